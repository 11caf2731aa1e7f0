-- The readable data lines, with their fields by name.
SELECT file_name,
    nullif(fields[list_position(names, 'farmer_id')], '') AS farmer_id,
    nullif(fields[list_position(names, 'district_id')], '') AS district_id,
    nullif(fields[list_position(names, 'farm_size_ha')], '') AS farm_size_ha,
    nullif(fields[list_position(names, 'fertilizer_kg')], '') AS fertilizer_kg,
    nullif(fields[list_position(names, 'crop_yield_kg_ha')], '') AS crop_yield_kg_ha,
    nullif(fields[list_position(names, 'crop_name')], '') AS crop_name,
    nullif(fields[list_position(names, 'remarks_if_any')], '') AS remarks_if_any
FROM csv_data_lines
WHERE is_readable
