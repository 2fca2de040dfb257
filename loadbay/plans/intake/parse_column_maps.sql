SELECT table_name, well_formed, field_names, mapped_columns, date_fields FROM maps
