"""pulsecity: road-sensor, incident and report analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  - column expressions (text folding, local time, geometry, delay text)
* ``sources``    - readers and writers (tables, staged CSV, XML, JSON, landing, partitioned sinks)
* ``operators``  - reusable DataFrame operators (de-duplication, lookups, nearest neighbours,
                   point-in-polygon, incremental merges, data-quality checks)
* ``plans``      - the data products, one function per product, composed from operators
* ``streaming``  - Structured Streaming versions of the incremental products
"""

__version__ = "0.1.0"
