WITH named AS (
    SELECT file_name, content, contains(file_name, '.xls') AS is_workbook,
           if(contains(file_name, '.'), string_split(file_name, '.')[-1], NULL) AS extension
    FROM landing_files
)
SELECT file_name, coalesce(left(file_name, length(file_name) - length(extension) - 1), file_name) AS stem,
       extension,
       CASE WHEN extension IN ('csv', 'json', 'avro', 'parquet') THEN extension
            WHEN extension IN ('xls', 'xlsx') THEN 'excel' END AS reader,
       is_workbook AND contains(file_name, 'product') AND NOT contains(file_name, 'product_category')
           AS to_products,
       is_workbook AND contains(file_name, 'product_category') AS to_categories,
       is_workbook AND contains(file_name, 'supplier') AS to_suppliers,
       octet_length(content) AS size_bytes
FROM named
