"""Turn hospital notes and their related tables into validated, model-ready datasets on Spark.

The layers, from the bottom up:

- ``functions``: column expressions that use only Spark built-ins.
- ``sources``: readers and writers.
- ``operators``: DataFrame transformations.
- ``plans`` and ``streaming``: batch and streaming jobs that read, transform and write data.
- ``queries``: predefined analytical queries over a directory of tables.

The optional subpackage ``llm`` prepares text corpora for language models. Nothing else depends on it.
"""

__version__ = "0.2.0"
