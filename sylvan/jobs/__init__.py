"""One function per job, each taking ``(spark, tables_folder)`` and returning a DataFrame.

Modules: ``hierarchy`` (lineage, closure, changes, feed), ``lookups`` (crosswalks,
name lists, preorder, sitemap pages), ``checklists`` (resolution, context, rows,
exchange-format tables), ``exports`` (serving the export queue, packages),
``publish`` (lookup files, classification list, sitemaps), ``feeds`` (Atom
feeds), ``families`` (per-family files and checks), ``registry`` (gates and
snapshots) and ``sync`` (index sync and taxon values).
"""
