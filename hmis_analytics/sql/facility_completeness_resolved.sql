-- chain input: resolved_rows
SELECT * FROM completeness
