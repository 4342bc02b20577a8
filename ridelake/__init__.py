"""ridelake: a Spark-native pipeline for taxi ride events.

Rides travel from a headed CSV file, through a message topic, into a raw JSON
Lines lake partitioned by arrival date, and from there into a 21-column staging
table. The models deduplicate staging into base rides, clean and enrich them
into silver rides, and publish a ride fact, a location dimension and daily
metrics, followed by data-quality checks on the ride key.

Sub-packages:

* ``functions`` - column expressions (text of floats, rounding, boxes, time, JSON).
* ``sources``   - readers for the lake, the topic, the CSV file and stored tables.
* ``operators`` - reusable DataFrame operators (dedup, checks, sketches, sinks).
* ``plans``     - the models, the analyst reports, audits and batch jobs.
* ``streaming`` - Structured Streaming jobs over the topic and the lake.
"""

__version__ = "0.1.0"
