"""Entry points for running each job on a data folder. Every public function takes ``(spark, data_dir)``.

Jobs that write output also take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder contains reference SQL for most queries, and the tests check their results against it.
"""
