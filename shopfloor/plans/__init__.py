"""Jobs over a folder of tables.

Each job takes the session and the folder holding the input tables
(``readings.parquet``, ``metric_csv_lines.parquet``, ``sensor_json_lines.parquet``,
``table_changes.parquet``), composes operators and returns a DataFrame.
"""
