"""fleetlens: fleet telemetry analytics on Apache Spark.

GPS and fuel readings from heavy equipment arrive as JSON messages. fleetlens
decodes and validates them, enriches them from the equipment register, detects
fuel theft with per-device streaming state, and runs the daily speeding and
fuel-drop jobs over the stored enriched log, together with reports on
distance, speed, fuel use, reporting gaps, tracks and coordinates.

Layout:
  functions/  column builders (JSON decoding, time, WKT, distance, UTM)
  operators/  DataFrame -> DataFrame building blocks (ordered per-device
              sequences, enrichment, fuel and speed rules, tracks)
  sources/    table and stream readers and writers
  plans/      the batch reports and jobs, each a function of (spark, root)
  streaming/  Structured Streaming jobs and their per-device state
"""

__version__ = "0.1.0"
