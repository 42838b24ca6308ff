"""fleetframe: PySpark jobs for sensor, energy and industrial data.

Clean and audit measurement tables, build gap-safe time-series and
network-flow features, profile and cluster panel data, train, evaluate and
explain models with Spark MLlib, score signal and image collections, search
control set-points and classify live telemetry with Structured Streaming.
"""
