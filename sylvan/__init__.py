"""sylvan: Spark jobs for a taxonomic name catalogue.

``sources`` reads tables, ``operators`` holds DataFrame-to-DataFrame logic,
``plans`` the shared physical patterns (lineage, numbering, checkpoints),
``sinks`` the writers, ``streaming`` the Structured Streaming jobs and ``jobs``
one function per job taking ``(spark, tables_folder)``.
"""
