SELECT table_name, faults, list_has_all(['unknown_date_field'], faults) AS loadable
FROM (
    SELECT table_name, list_filter([
        if(column_names IS NULL, 'no_staging_table', NULL),
        if(field_names IS NULL, 'no_map', NULL),
        if(len(field_names) <> width, 'width_mismatch', NULL),
        if(len(mapped_columns) = 0, 'no_columns', NULL),
        if(NOT list_has_all(field_names, mapped_columns), 'unknown_field', NULL),
        if(NOT list_has_all(coalesce(column_names, []), mapped_columns), 'unknown_column', NULL),
        if(NOT list_has_all(field_names, date_fields), 'unknown_date_field', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM configured
)
