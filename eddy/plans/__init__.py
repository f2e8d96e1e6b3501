"""Ready-made jobs over the click and text tables.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns the job's result as a DataFrame. Jobs with side
outputs (line sinks, CSV files) write them below ``out_dir``, or below a
fresh folder in the session's checkpoint directory when none is given.
"""
