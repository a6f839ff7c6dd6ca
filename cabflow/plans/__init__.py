"""End-to-end jobs over a folder of trip tables.

Each job takes a session and the folder holding the Parquet tables
(``trip_payloads``, ``trip_csv_lines``, ``trip_store``, ``trip_store_wide``)
and returns a DataFrame; jobs that write tables keep them under the
session's checkpoint folder and return what they read back.
"""
