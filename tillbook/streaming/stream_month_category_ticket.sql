-- The stream ends with the same rows as the batch report.
{{month_category_ticket}}
