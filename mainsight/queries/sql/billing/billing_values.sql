-- Every export row with its texts cleaned and its numbers and dates read.
WITH trimmed AS (
    SELECT row_id, file_name, regexp_replace(COLUMNS(* EXCLUDE (row_id, file_name)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM billing_export
), texts AS (
    SELECT row_id, file_name, nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, file_name)), '(?i)^(nan|none)$', ''), '')
    FROM trimmed
), numbers AS (
    SELECT row_id, nullif(regexp_extract(
        replace(regexp_replace(COLUMNS('_index|_volume|adjustment|credit|itude'), '[ \xA0\x{202F}]', '', 'g'), ',',
            '.'),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')::DOUBLE
    FROM texts
), dates AS (
    SELECT row_id, try_strptime(
        trim(regexp_extract(COLUMNS('_date'), '^\d{4}-\d\d-\d\d( |$)|^\d\d/\d\d/\d{4}$')),
        ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y'])::DATE
    FROM texts
)
SELECT row_id, file_name, contract_no, category, start_code, end_code, meter_no, customer_name, address,
    CASE WHEN locality SIMILAR TO '\d+(\.0)?' AND sector_no SIMILAR TO '\d+(\.0)?'
         THEN split_part(locality, '.', 1)::HUGEINT || '_' || split_part(sector_no, '.', 1)::HUGEINT
         ELSE locality || '_' || sector_no END AS area_code,
    numbers.* EXCLUDE (row_id) REPLACE (try_cast(trunc(numbers.credit) AS INTEGER) AS credit),
    dates.* EXCLUDE (row_id)
FROM texts JOIN numbers USING (row_id) JOIN dates USING (row_id)
