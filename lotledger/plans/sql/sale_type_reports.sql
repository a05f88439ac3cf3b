SELECT sale_type, type_position AS position, row_kind, record FROM records WHERE row_kind <> 'separator'
