SELECT position, sale_type, row_kind, record FROM records
