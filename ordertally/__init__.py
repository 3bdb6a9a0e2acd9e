"""Order analytics on Spark.

The package turns a stream of JSON order messages into typed order tables and
publishes revenue, product and per-minute metrics on top of them:

* ``sources``    read and write message exports, order tables and CSV extracts;
* ``functions``  column expressions for decoding, parsing and encoding orders;
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, metrics,
                 product selection, time series, insights, forecasts);
* ``streaming``  Structured Streaming ingest and live metrics;
* ``plans``      end-to-end jobs over a data folder, each returning a DataFrame.

Every operator is a lazy DataFrame transformation; nothing is collected to the
driver except bounded scalars (for example the largest requested top-N).
"""

__version__ = "0.1.0"
