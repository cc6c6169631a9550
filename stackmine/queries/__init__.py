"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)``, runs one operator or job with its default settings, and returns a
DataFrame. Job output goes to a scratch folder that lasts for the lifetime of the application. To persist
it, call the job in ``stackmine.plans`` or ``stackmine.streaming`` directly.
"""
