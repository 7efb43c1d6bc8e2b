"""Profile raw marketplace exports and model them as a star schema with Apache Spark.

Each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``operators``: generic DataFrame transformations with no business logic.
* ``sources``: declared schemas, readers, writers and stored tables.
* ``plans``: batch jobs.
* ``streaming``: jobs that update tables incrementally as files arrive.
* ``llm``: optional preprocessing of text corpora for training.
"""

__version__ = "0.1.0"
