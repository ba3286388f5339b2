"""Schema definitions for the input tables."""

BILLING_TEXT_COLUMNS = (
    "contract_no",
    "locality",
    "sector_no",
    "route_no",
    "route_order",
    "category",
    "admin_type",
    "start_date",
    "end_date",
    "start_index",
    "end_index",
    "start_code",
    "end_code",
    "actual_volume",
    "billed_volume",
    "adjustment",
    "credit",
    "meter_no",
    "fitted_date",
    "reader_no",
    "customer_name",
    "address",
    "latitude",
    "longitude",
)

_EXTRACTED_READINGS_SCHEMA = """
    reading_id bigint, point_code string, source_code string, kind string, channel string, read_at timestamp_ntz,
    raw_value double, unit string, header_label string, is_upstream boolean, is_downstream boolean,
    file_name string, extracted_at timestamp_ntz"""

SCHEMAS = {
    "sensor_readings": _EXTRACTED_READINGS_SCHEMA,
    "survey_readings": _EXTRACTED_READINGS_SCHEMA,
    "measure_points": """
        point_code string, point_name string, source_code string, point_group string,
        latitude decimal(10,7), longitude decimal(10,7),
        is_pressure boolean, is_flow boolean, is_reservoir boolean, is_regulator boolean, is_active boolean,
        memberships array<struct<group_name: string, coefficient: decimal(6,3), is_active: boolean>>,
        channel_labels array<struct<channel: string, display_label: string>>""",
    "landing_files": "file_path string, modified_at timestamp_ntz, content binary",
    "scada_archive": "variable_id bigint, read_at timestamp_ntz, raw_value double",
    "scada_variables": """
        variable_id bigint, variable_label string, unit string,
        stations array<struct<station_id: bigint, station_name: string>>""",
    "billing_export": ", ".join(
        [
            "row_id bigint",
            *(f"{name} string" for name in BILLING_TEXT_COLUMNS),
            "file_name string",
        ]
    ),
    "workbook_cells": """
        file_name string, sheet_name string, row_no int, col_no int, cell_type string, cell_text string, feed string""",
    "service_units": """
        unit_id bigint, unit_type string, unit_code string, unit_name string, second_name string, category string,
        province_code string, length_km double, is_active boolean, aliases array<string>,
        zone_weights array<struct<zone_code: string, weight: decimal(6,4)>>""",
    "code_lists": """
        code string, list_name string, title string, category string, unit string, province_code string,
        display_order int, is_active boolean, aliases array<string>""",
    "entry_batches": """
        batch_id bigint, centre_id bigint, period_month date, data_type string, created_by string,
        created_at timestamp_ntz, submitted_at timestamp_ntz,
        transfers array<struct<sent_by: string, note: string, sent_at: timestamp_ntz, is_done: boolean>>,
        change_requests array<struct<
            requested_by: string, recipient: string, note: string, request_state: string,
            requested_at: timestamp_ntz>>""",
    "entry_lines": """
        line_id bigint, batch_id bigint, type_code string, line_state string, raw_value double, complaint_count int,
        outage_hours double, handling_days double, other_note string, modified_at timestamp_ntz,
        decisions array<struct<
            stage: string, verdict: string, reason: string, decided_by: string, decided_at: timestamp_ntz,
            corrections: array<struct<
                corrected_by: string, corrected_at: timestamp_ntz, note: string, field_name: string,
                old_text: string, new_text: string>>>>""",
    "app_actions": """
        action_id bigint, user_code string, action_code string, batch_id bigint, line_id bigint, details string,
        acted_at timestamp_ntz, is_pending boolean""",
}
