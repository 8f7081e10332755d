-- Rows, columns and empty cells of every workbook's first sheet.
SELECT book_id, (max(row_idx) - 1)::BIGINT AS num_rows, max(col_idx)::BIGINT AS num_columns,
  ((max(row_idx) - 1) * max(col_idx) - count_if(row_idx >= 2 AND cell_kind <> 'error'
     AND NOT (cell_kind = 'formula' AND cached_value IS NULL)))::BIGINT AS null_cells
FROM workbook_cells WHERE sheet_index = 0 GROUP BY book_id
