-- The records of the station list that have an id.
-- Uses: sheet_records
SELECT 'PCWIN_' || trunc(cells['Station_ID'].number)::BIGINT AS point_code, cells['Nom_Station'].text AS name,
    nullif(cells['Groupe_Mesure'].text, 'nan') AS group_name, sheet_order
FROM sheet_records
WHERE feed = 'stations' AND point_code IS NOT NULL
