"""eddy: click-stream and text analytics as composable Spark DataFrame jobs.

The package turns raw click logs and text lines into running per-key
statistics, count and time windows, watermarks, shard layouts, sketches and
line/CSV outputs. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the work
is spread over the cluster; the streaming forms live in ``eddy.streaming``.
"""

__version__ = "0.1.0"
