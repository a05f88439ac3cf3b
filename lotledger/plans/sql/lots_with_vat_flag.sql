SELECT sale_id, lot_no, vat_id, vat_shown_separately FROM auction_lots LEFT JOIN vat_rates USING (vat_id)
