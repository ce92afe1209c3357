"""Name documents and the checklist tables around them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.sources.tables import SCANS, read_table

CURRENT_VERSION = "2025-06"

_S = T.StringType()
_SS = T.ArrayType(T.StringType())

# The fixed fields of a name document, in stored order.
DOC_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name_id_s", _S),
        T.StructField("classification_id_s", _S),
        T.StructField("name_id_deduplicated_ss", _SS),
        T.StructField("role_s", _S),
        T.StructField("rank_s", _S),
        T.StructField("parent_id_s", _S),
        T.StructField("accepted_id_s", _S),
        T.StructField("name_path_s", _S),
        T.StructField("name_ancestor_path", _S),
        T.StructField("full_name_string_plain_s", _S),
        T.StructField("full_name_string_alpha_s", _S),
        T.StructField("full_name_string_html_s", _S),
        T.StructField("full_name_string_no_authors_plain_s", _S),
        T.StructField("name_string_s", _S),
        T.StructField("genus_string_s", _S),
        T.StructField("species_string_s", _S),
        T.StructField("authors_string_s", _S),
        T.StructField("basionym_id_s", _S),
        T.StructField("identifiers_other_value_ss", _SS),
        T.StructField("publication_year_i", T.IntegerType()),
        T.StructField("citation_micro_s", _S),
        T.StructField("citation_micro_t", _S),
        T.StructField("nomenclatural_status_s", _S),
        T.StructField("reference_contexts_ss", _SS),
        T.StructField("reference_uris_ss", _SS),
        T.StructField("reference_labels_ss", _SS),
        T.StructField("ten_name_s", _S),
        T.StructField("ten_uri_s", _S),
        T.StructField("editors_name_ss", _SS),
        T.StructField("editors_orcid_ss", _SS),
    ]
)


def scan_name_docs(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> DataFrame:
    """The name documents of one classification version, with their fixed types.

    The version filter is pushed into the Parquet scan. Fields absent from the
    stored data read as NULL.
    """
    stored = read_table(spark, root, "name_docs")
    have = set(stored.columns)
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in DOC_SCHEMA.fields
    ]
    return stored.filter(F.col("classification_id_s") == version).select(*cols)


@dataclass
class Checklists:
    """Inputs of the checklist jobs: documents of one version, scores, sources and requests."""

    docs: DataFrame
    scores: DataFrame
    sources: DataFrame
    requests: DataFrame
    version: str = CURRENT_VERSION
    derived: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession


CHECKLIST_TABLES = ("name_docs", "source_scores", "data_sources", "export_requests")


def scan_checklists(spark: SparkSession, root: str, version: str = CURRENT_VERSION) -> Checklists:
    """Load the checklist inputs under ``root``; jobs of a session share them until a file changes."""

    def load() -> Checklists:
        return Checklists(
            docs=scan_name_docs(spark, root, version),
            scores=read_table(spark, root, "source_scores"),
            sources=read_table(spark, root, "data_sources"),
            requests=read_table(spark, root, "export_requests"),
            version=version,
        )

    return SCANS.get(spark, root, CHECKLIST_TABLES, load, version)
