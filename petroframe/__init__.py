"""Oil-field production and cost analytics as composable Spark DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions: the two rounding rules, exact sums and
  means, text clean-up and display formats.
* ``sources`` -- declared schemas, table readers, CSV readers and writers.
* ``operators`` -- DataFrame-to-DataFrame building blocks (current reports,
  daily derivation, monthly roll-ups, reports, trends, fits, data quality).
* ``plans`` -- end-to-end jobs that read the input tables from a folder and
  return (and where asked, write) their result.
* ``streaming`` -- Structured Streaming jobs over arriving daily reports.
"""

__version__ = "0.1.0"
