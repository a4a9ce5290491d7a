"""Stored claim files: listing, loss-notice and reinspection XML extraction, rough drafts,
partner delivery and the routed output streams.

Files are rows of ``claim_files`` (path, modified_at, size, content). XML is parsed with
``from_xml`` against an explicit schema, so codes keep their leading zeros and a malformed
document lands in the corrupt-record field instead of failing the job. Lookups "at any depth"
use ``xpath`` only on documents that already parsed, because ``xpath`` raises on bad XML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.sources.tables import read_table

LOSS_NOTICE_PREFIX = "firstNoticeOfLossReceived/"
REINSPECTION_SUFFIX = "REINSPECTION_FORM.XML"
ROUGH_DRAFT_NAME = r"^([^_]+)_(?:(\d+)__?|_)GENERIC_ROUGHDRAFT\.xml$"
XACTDOC_ROOT = r"(?s)^\s*(<\?xml[^>]*\?>)?\s*(<!--.*?-->\s*)*<XACTDOC[\s/>]"
ADDRESS_PREFERENCE = ("Property", "Home", "Mailing")

_S = T.StringType()


def _attrs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(f"_{n}", _S) for n in names])


def _elem(**children) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in children.items()])


_ADDRESS = _attrs("type", "street", "city", "state", "postal")
_CONTACT = T.StructType(list(_attrs("type", "name").fields) + [
    T.StructField("ADDRESSES", _elem(ADDRESS=T.ArrayType(_ADDRESS))),
    T.StructField("CONTACTMETHODS", _elem(EMAIL=T.ArrayType(_attrs("address")))),
])
_COVERAGE = T.StructType(list(_attrs("claimNumber", "policyNumber", "dateInitCov").fields)
                         + [T.StructField("TOL", _attrs("code", "desc"))])
LOSS_NOTICE_SCHEMA = _elem(
    XACTNET_INFO=_attrs("transactionId", "originalTransactionId", "businessUnit", "carrierId",
                        "rotationTrade", "assignmentId"),
    ADM=T.StructType(list(_attrs("dateOfLoss", "dateReceived").fields)
                     + [T.StructField("COVERAGE_LOSS", _COVERAGE)]),
    CONTACTS=_elem(CONTACT=T.ArrayType(_CONTACT)),
    _corrupt=_S,
)
REINSPECTION_HEADER_SCHEMA = _elem(
    XACTNET_INFO=_attrs("transactionId", "assignmentId", *[f"carrierOrgLevel{i}"
                                                          for i in range(1, 7)]),
    _corrupt=_S,
)

# Filtered totals of a reinspection: {Overhead, Profit, Over, Under, Total, Orig} x
# {Acv, Dep, Rcv}, as attribute names.
TOTAL_ATTRIBUTES = tuple(f"filtered{part}{kind}"
                         for part in ("Overhead", "Profit", "Over", "Under", "Total", "Orig")
                         for kind in ("Acv", "Dep", "Rcv"))

_XML_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
                "ignoreSurroundingSpaces": "false"}


def claim_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claim_files")


def path_segment(path, i: int):
    """The ``i``-th (1-based) '/'-separated segment of ``path``, NULL when missing."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= i, F.get(parts, i - 1))


# Reference SQL (DuckDB) of the whole-folder, recursive file scan.
CLAIM_FILE_SCAN_SQL = """
SELECT path,
       list_extract(string_split(path, '/'), 1) AS subtype,
       list_extract(string_split(path, '/'), 2) AS assignment_id,
       list_extract(string_split(path, '/'), 3) AS trace_id,
       list_extract(string_split(path, '/'), -1) AS file_name,
       size, modified_at
FROM claim_files
"""

ROUGH_DRAFT_EXTRACT_SQL = """
WITH f AS (
    SELECT *, list_extract(string_split(path, '/'), -1) AS name FROM claim_files
)
SELECT path,
       coalesce(nullif(regexp_extract(name, '^([^_]+)_([0-9]+)__?GENERIC_ROUGHDRAFT\\.xml$', 1), ''),
                regexp_extract(name, '^([^_]+)__GENERIC_ROUGHDRAFT\\.xml$', 1)) AS assignment_id,
       coalesce(nullif(regexp_extract(name, '^([^_]+)_([0-9]+)__?GENERIC_ROUGHDRAFT\\.xml$', 2), ''),
                '0') AS version,
       content, size, modified_at
FROM f
WHERE regexp_matches(name, '^[^_]+_[0-9]+__?GENERIC_ROUGHDRAFT\\.xml$')
   OR regexp_matches(name, '^[^_]+__GENERIC_ROUGHDRAFT\\.xml$')
"""


# ------------------------------------------------------------------------- file scan


def scan_files(files: DataFrame, root: str = "", recursive: bool = True) -> DataFrame:
    """Files under ``root`` with their path parts; not recursive keeps direct children."""
    p = F.col("path")
    df = files.where(p.startswith(root)) if root else files
    if not recursive:
        df = df.where(~F.substring(p, len(root) + 1, 1 << 30).contains("/"))
    return df.select("path", path_segment(p, 1).alias("subtype"),
                     path_segment(p, 2).alias("assignment_id"),
                     path_segment(p, 3).alias("trace_id"),
                     F.substring_index(p, "/", -1).alias("file_name"), "size", "modified_at")


def claim_file_scan(spark: SparkSession, root: str, prefix: str = "",
                    recursive: bool = True) -> DataFrame:
    return scan_files(claim_files(spark, root).select("path", "size", "modified_at"), prefix,
                      recursive)


# ------------------------------------------------------------------------ loss notices


def _parse_loss_notices(files: DataFrame) -> DataFrame:
    notices = files.where(F.col("path").startswith(LOSS_NOTICE_PREFIX))
    return notices.select("path", "content",
                          F.from_xml("content", LOSS_NOTICE_SCHEMA, _XML_OPTIONS).alias("x"))


def _loss_notice_ok():
    return (F.col("x").isNotNull() & F.col("x")["_corrupt"].isNull()
            & F.col("content").rlike(XACTDOC_ROOT))


def extract_loss_notices(files: DataFrame) -> DataFrame:
    """Loss-notice fields of every well-formed ``XACTDOC`` first-notice file.

    Contact: the first ``CONTACT`` of type ``Client``, its first e-mail, and its address of
    type Property, else Home, else Mailing (the last of that type), else the first address.
    """
    df = _parse_loss_notices(files).where(_loss_notice_ok())
    x = F.col("x")
    info = x["XACTNET_INFO"]
    cov = x["ADM"]["COVERAGE_LOSS"]
    client = F.get(F.filter(x["CONTACTS"]["CONTACT"], lambda c: c["_type"] == F.lit("Client")), 0)
    df = df.withColumn("_client", client)
    addrs = F.col("_client")["ADDRESSES"]["ADDRESS"]

    def last_of_type(kind: str):
        return F.try_element_at(F.filter(addrs, lambda a: a["_type"] == F.lit(kind)), F.lit(-1))

    chosen = F.coalesce(*[last_of_type(t) for t in ADDRESS_PREFERENCE], F.get(addrs, 0))
    df = df.withColumn("_addr", chosen)
    tid, otid = info["_transactionId"], info["_originalTransactionId"]
    return df.select(
        "path", path_segment(F.col("path"), 2).alias("assignment_id"),
        tid.alias("transaction_id"), otid.alias("original_transaction_id"),
        info["_businessUnit"].alias("business_unit"), info["_carrierId"].alias("carrier_id"),
        info["_rotationTrade"].alias("rotation_trade"),
        x["ADM"]["_dateOfLoss"].alias("date_of_loss"),
        x["ADM"]["_dateReceived"].alias("date_received"),
        cov["_claimNumber"].alias("claim_number"), cov["_policyNumber"].alias("policy_number"),
        cov["_dateInitCov"].alias("date_init_cov"), cov["TOL"]["_code"].alias("loss_code"),
        cov["TOL"]["_desc"].alias("loss_desc"),
        F.col("_client")["_name"].alias("contact_name"),
        F.get(F.col("_client")["CONTACTMETHODS"]["EMAIL"], 0)["_address"].alias("contact_email"),
        F.col("_addr")["_type"].alias("address_type"), F.col("_addr")["_street"].alias("street"),
        F.col("_addr")["_city"].alias("city"), F.col("_addr")["_state"].alias("state"),
        F.col("_addr")["_postal"].alias("postal"),
        ((F.coalesce(otid, F.lit("")) != F.lit("")) & ~otid.eqNullSafe(tid))
        .alias("is_reassignment"),
        F.col("content").alias("raw_xml"))


def loss_notice_rejects(files: DataFrame) -> DataFrame:
    """First-notice files that are not well-formed ``XACTDOC`` documents, with the reason."""
    df = _parse_loss_notices(files).where(~F.coalesce(_loss_notice_ok(), F.lit(False)))
    reason = (F.when(F.col("content").isNull() | (F.trim("content") == F.lit("")),
                     F.lit("empty"))
              .when(F.col("x")["_corrupt"].isNotNull(), F.lit("malformed_xml"))
              .otherwise(F.lit("not_xactdoc")))
    return df.select("path", reason.alias("reason"))


def loss_notice_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_loss_notices(claim_files(spark, root))


def loss_notice_reject_files(spark: SparkSession, root: str) -> DataFrame:
    return loss_notice_rejects(claim_files(spark, root))


def partner_deliveries(notices: DataFrame, carriers=("C0042",),
                       trades=("Water", "Roofing")) -> DataFrame:
    """Loss notices of the given carriers and trades, for the partner's delivery stream."""
    return notices.where(F.col("carrier_id").isin(*carriers)
                         & F.col("rotation_trade").isin(*trades)).select(
        "path", "assignment_id", "transaction_id", "carrier_id", "rotation_trade",
        "claim_number")


def partner_delivery_feed(spark: SparkSession, root: str, carriers=("C0042",),
                          trades=("Water", "Roofing")) -> DataFrame:
    return partner_deliveries(loss_notice_extract(spark, root), carriers, trades)


# ------------------------------------------------------------------------ reinspections


def _first_attr(path: str):
    return F.get(F.xpath("content", F.lit(path)), 0)


def extract_reinspections(files: DataFrame) -> DataFrame:
    """Header fields and filtered totals of well-formed reinspection files.

    Totals come from the ``FILTERED_TOTALS`` under ``REINSPECTION_INFO``, else from the first
    ``FILTERED_TOTALS`` anywhere; numbers that do not parse give NULL.
    """
    forms = files.where(F.upper(F.col("path")).endswith(REINSPECTION_SUFFIX)).select(
        "path", "content",
        F.from_xml("content", REINSPECTION_HEADER_SCHEMA, _XML_OPTIONS).alias("x"))
    ok = forms.where(F.col("x").isNotNull() & F.col("x")["_corrupt"].isNull()
                     & F.col("content").rlike(r"^\s*(<\?xml[^>]*\?>)?\s*<"))
    has_ri = F.xpath_boolean("content", F.lit("count(//REINSPECTION_INFO/FILTERED_TOTALS) > 0"))
    df = ok.withColumn("_ri", has_ri)

    def total(attr: str):
        return F.when(F.col("_ri"), _first_attr(f"(//REINSPECTION_INFO/FILTERED_TOTALS)[1]/@{attr}")
                      ).otherwise(_first_attr(f"(//FILTERED_TOTALS)[1]/@{attr}"))

    info = F.col("x")["XACTNET_INFO"]
    return df.select(
        "path", info["_transactionId"].alias("transaction_id"),
        info["_assignmentId"].alias("assignment_id"),
        F.array(*[info[f"_carrierOrgLevel{i}"] for i in range(1, 7)]).alias("carrier_org_levels"),
        _first_attr("(//COVERAGE_LOSS)[1]/@catastrophe").alias("catastrophe"),
        _first_attr("(//COVERAGE_LOSS)[1]/TOL/@code").alias("loss_code"),
        F.trim(_first_attr("(//REINSPECTION_INFO)[1]/@reinspectedEstimateCount"))
        .try_cast("int").alias("reinspected_estimate_count"),
        F.map_from_arrays(F.array(*[F.lit(a) for a in TOTAL_ATTRIBUTES]),
                          F.array(*[F.trim(total(a)).try_cast("double")
                                    for a in TOTAL_ATTRIBUTES])).alias("totals"),
        F.trim(total("filteredErrorPercentRcv")).try_cast("double").alias("error_percent_rcv"),
        F.trim(total("filteredOverwriteCount")).try_cast("int").alias("overwrite_count"),
        F.trim(total("filteredUnderwriteCount")).try_cast("int").alias("underwrite_count"),
        total("filteredOverheadReason").alias("overhead_reason"),
        F.col("content").alias("raw_xml"))


def reinspection_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_reinspections(claim_files(spark, root))


# ------------------------------------------------------------------------- rough drafts


def extract_rough_drafts(files: DataFrame) -> DataFrame:
    """Assignment id and version (``0`` when absent) from rough-draft file names."""
    name = F.substring_index(F.col("path"), "/", -1)
    version = F.regexp_extract(name, ROUGH_DRAFT_NAME, 2)
    return files.where(name.rlike(ROUGH_DRAFT_NAME)).select(
        "path", F.regexp_extract(name, ROUGH_DRAFT_NAME, 1).alias("assignment_id"),
        F.when(version != F.lit(""), version).otherwise(F.lit("0")).alias("version"),
        "content", "size", "modified_at")


def rough_draft_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_rough_drafts(claim_files(spark, root))


# ------------------------------------------------------------------------ routed streams


def _routed(df: DataFrame, route: str, trace_id, assignment_id) -> DataFrame:
    return df.select(F.lit(route).alias("route"), trace_id.alias("trace_id"),
                     assignment_id.alias("assignment_id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))


def route_status_outputs(notices: DataFrame, partner: DataFrame, reinspections: DataFrame,
                         drafts: DataFrame, changes: DataFrame, notes: DataFrame) -> DataFrame:
    """Every (route, row) that the six routing rules emit.

    File rules: loss notices, partner delivery, reinspection forms and rough drafts (the trace
    id is the third path segment). Event rules: status changes and assignment notes. A row
    matched by several rules is emitted once per rule.
    """
    seg3 = path_segment(F.col("path"), 3)
    parts = [
        _routed(notices.drop("raw_xml"), "loss_notice", seg3, F.col("assignment_id")),
        _routed(partner, "partner_delivery", seg3, F.col("assignment_id")),
        _routed(reinspections.drop("raw_xml"), "reinspection", seg3,
                path_segment(F.col("path"), 2)),
        _routed(drafts.drop("content"), "rough_draft", seg3, F.col("assignment_id")),
        _routed(changes, "status_change", F.col("trace_id"), F.col("assignment_id")),
        _routed(notes, "assignment_note", F.col("trace_id"), F.col("assignment_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_routed_streams(spark: SparkSession, root: str) -> DataFrame:
    from claimflow.plans.status_feed import (accepted_status_events, assignment_notes,
                                             status_change_records)

    notices = loss_notice_extract(spark, root)
    accepted = accepted_status_events(spark, root)
    return route_status_outputs(notices, partner_deliveries(notices),
                                reinspection_extract(spark, root), rough_draft_extract(spark, root),
                                status_change_records(accepted), assignment_notes(accepted))
