SELECT vendor_ref, count(*) AS line_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS all_lines
FROM statement_lines JOIN vendor_statements USING (statement_no)
WHERE hammer > 0.005 AND vendor_ref IS NOT NULL
GROUP BY vendor_ref QUALIFY 100 * line_estimate >= all_lines
