"""Access-policy exports: validation, flattening, and who each service's policies name.

Each export body is parsed once with ``from_json`` against an explicit, narrow schema
(only the fields the jobs read), so malformed bodies become a flagged row instead of
failing the job. Flattening uses ``posexplode`` level by level, which is a narrow
transformation; only the distinct-pair and count jobs shuffle, on the pair itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kiln.runtime import new_run_dir, new_table_name
from kiln.sources.files import append_partitioned, read_whole_files
from kiln.sources.tables import read_table

CORRUPT = "_corrupt_record"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ACCESS = StructType([StructField("type", StringType()), StructField("isAllowed", BooleanType())])
ITEM = StructType(
    [
        StructField("users", ArrayType(StringType())),
        StructField("accesses", ArrayType(ACCESS)),
    ]
)
POLICY = StructType(
    [
        StructField("id", LongType()),
        StructField("service", StringType()),
        StructField("name", StringType()),
        StructField("isEnabled", BooleanType()),
        StructField("policyItems", ArrayType(ITEM)),
        StructField("denyPolicyItems", ArrayType(ITEM)),
    ]
)
# The part of an export document the jobs read; everything else is skipped by the parser.
EXPORT_DOCUMENT = StructType(
    [StructField("policies", ArrayType(POLICY)), StructField(CORRUPT, StringType())]
)


def size_or_zero(c: Column | str) -> Column:
    """Array length, with a NULL array counting as empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Exports with ``doc`` (the parsed document) and ``valid_json``."""
    doc = F.from_json("body", EXPORT_DOCUMENT, STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT})
    valid = is_json_object(F.col("body")).alias("valid_json")
    return exports.select(*(c for c in exports.columns if c != "body"), doc.alias("doc"), valid)


def is_json_object(body: Column) -> Column:
    """Whether ``body`` is one well-formed JSON object and nothing else.

    Tested apart from the schema: a field of an unexpected type makes its own value NULL, not
    the document malformed.
    """
    members = F.from_json(body, MapType(StringType(), StringType()), STRICT_JSON)
    # A body that closes the added bracket itself hides what follows, here one or two numbers.
    followed = lambda rest: F.json_array_length(F.concat(F.lit("[["), body, F.lit("]"), F.lit(rest), F.lit("]")))
    single = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & (followed(",1") == 2) & (followed(",1,1") == 3)
    return F.coalesce(members.isNotNull() & single & F.btrim(body, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed exports whose body is well-formed JSON."""
    return parse_exports(read_table(spark, data_dir, "policy_exports")).filter("valid_json")


# Where a policy export's id stands in the path of its file.
EXPORT_ID = r"export_id=([0-9]+)"


def policy_files(spark: SparkSession, folder: str, id_pattern: str = EXPORT_ID) -> DataFrame:
    """Exports that lie under ``folder`` as one JSON file each, parsed. ``host`` is unknown, and
    ``export_id`` is NULL if the file's path has none."""
    bodies = read_whole_files(spark, folder)
    export_id = F.regexp_extract("file", id_pattern, 1).try_cast("bigint")
    nothing = F.lit(None)
    return parse_exports(
        bodies.select(
            export_id.alias("export_id"),
            nothing.cast("timestamp").alias("exported_at"),
            nothing.cast("string").alias("host"),
            "body",
            "file",
        )
    )


def files_service_users(spark: SparkSession, folder: str, quarantine: str, path: str) -> DataFrame:
    """Distinct users that each JSON file under ``folder`` names per service.

    Malformed files give no rows. They are appended, with their path, to the catalog table
    ``quarantine`` stored at ``path``.
    """
    parsed = policy_files(spark, folder)
    malformed = parsed.where("NOT valid_json").select("export_id", "file", F.lit("malformed_json").alias("reason"))
    append_partitioned(malformed, quarantine, path)
    return item_users(parsed.where("valid_json")).select("export_id", "service", "user").distinct()


def policies(valid_docs: DataFrame) -> DataFrame:
    """One row per policy of every valid export, with its 0-based position."""
    return valid_docs.select(
        "export_id", "exported_at", "host", F.posexplode("doc.policies").alias("policy_pos", "policy")
    ).withColumn("policy_pos", F.col("policy_pos").cast("int"))


def item_users(valid_docs: DataFrame, items_field: str = "policyItems") -> DataFrame:
    """One row per non-NULL user name of every item of every policy (NULL or empty lists
    give no rows; a repeated name gives a row per occurrence)."""
    items = policies(valid_docs).select(
        "export_id",
        "exported_at",
        "host",
        "policy_pos",
        F.col("policy.service").alias("service"),
        F.posexplode(f"policy.{items_field}").alias("item_pos", "item"),
    )
    users = items.select(
        "export_id",
        "exported_at",
        "host",
        "policy_pos",
        F.col("item_pos").cast("int").alias("item_pos"),
        "service",
        F.posexplode("item.users").alias("user_pos", "user"),
    )
    return users.filter(F.col("user").isNotNull()).withColumn("user_pos", F.col("user_pos").cast("int"))


def quarantine_malformed(spark: SparkSession, parsed: DataFrame) -> str:
    """Write the ids of malformed exports to their own table; returns its name."""
    table = new_table_name("policy_quarantine")
    (
        parsed.filter(~F.col("valid_json"))
        .select("export_id", "host", "exported_at", F.lit("malformed_json").alias("reason"))
        .write.format("parquet")
        .option("path", new_run_dir(spark, "policy_quarantine"))
        .saveAsTable(table)
    )
    return table


def policy_export_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: whether the body is well-formed JSON and how many policies it holds;
    malformed exports are also written to a quarantine table."""
    parsed = parse_exports(read_table(spark, data_dir, "policy_exports"))
    quarantine_malformed(spark, parsed)
    return parsed.select(
        "export_id",
        "valid_json",
        F.when(F.col("valid_json"), size_or_zero("doc.policies")).alias("policies"),
    )


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy of every valid export."""
    return policies(valid_documents(spark, data_dir)).select(
        "export_id",
        "policy_pos",
        F.col("policy.id").alias("policy_id"),
        F.col("policy.service").alias("service"),
        F.col("policy.name").alias("name"),
        F.col("policy.isEnabled").alias("is_enabled"),
        size_or_zero("policy.policyItems").alias("items"),
    )


def policy_item_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user named by an allow item, with where the entry came from."""
    return item_users(valid_documents(spark, data_dir)).select(
        "export_id", "policy_pos", "item_pos", "user_pos", "service", "user"
    )


def service_user_pairs(valid_docs: DataFrame) -> DataFrame:
    """Distinct (service, user) pairs named by allow items."""
    return item_users(valid_docs).select("service", "user").distinct()


def policy_service_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (service, user) pairs named by allow items across all valid exports."""
    return service_user_pairs(valid_documents(spark, data_dir))


def policy_user_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs keyed by user."""
    return service_user_pairs(valid_documents(spark, data_dir)).select("user", "service")


def policy_service_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users named per service."""
    pairs = service_user_pairs(valid_documents(spark, data_dir))
    return pairs.groupBy("service").agg(F.count(F.lit(1)).alias("users"))


def policy_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """A HyperLogLog++ estimate of distinct users per service in one pass (no pair shuffle)."""
    users = item_users(valid_documents(spark, data_dir))
    return users.groupBy("service").agg(F.approx_count_distinct("user", rsd).alias("users_approx"))


def policy_user_access_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (service, user, access_type) granted by allowed accesses of enabled policies."""
    enabled = policies(valid_documents(spark, data_dir)).filter(
        F.coalesce(F.col("policy.isEnabled"), F.lit(True))
    )
    items = enabled.select(F.col("policy.service").alias("service"), F.explode("policy.policyItems").alias("item"))
    granted = F.array_distinct(
        F.transform(F.filter("item.accesses", lambda a: F.coalesce(a["isAllowed"], F.lit(False))), lambda a: a["type"])
    )
    per_item = items.select("service", F.col("item.users").alias("users"), granted.alias("types"))
    per_user = per_item.select("service", F.explode("users").alias("user"), "types").filter(F.col("user").isNotNull())
    return per_user.select("service", "user", F.explode("types").alias("access_type")).distinct()


def policy_current_service_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs named by each host's latest valid export (ties go to the larger export id)."""
    valid = valid_documents(spark, data_dir)
    current = valid.groupBy("host").agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id")
    )
    users = item_users(valid).join(current, ["host", "export_id"], "left_semi")
    return users.select("host", "service", "user").distinct()


def policy_allow_deny_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that are both allowed (policyItems) and denied (denyPolicyItems) somewhere.

    Both sides are tagged and grouped once by pair, so no join is needed.
    """
    valid = valid_documents(spark, data_dir)
    allowed = item_users(valid, "policyItems").select("service", "user", F.lit(True).alias("allow"))
    denied = item_users(valid, "denyPolicyItems").select("service", "user", F.lit(False).alias("allow"))
    flags = allowed.unionByName(denied).groupBy("service", "user").agg(
        F.max(F.col("allow").cast("int")).alias("a"), F.min(F.col("allow").cast("int")).alias("d")
    )
    return flags.filter((F.col("a") == 1) & (F.col("d") == 0)).select("service", "user")


def policy_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each (service, user) pair was first and last named, and by how many exports:
    the audit trail behind the distinct pairs."""
    users = item_users(valid_documents(spark, data_dir))
    return users.groupBy("service", "user").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.count_distinct("export_id").alias("exports"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (tables registered as views).

_DOC_TYPE = (
    '{"policies": [{"id": "BIGINT", "service": "VARCHAR", "name": "VARCHAR", "isEnabled": "BOOLEAN", '
    '"policyItems": [{"users": ["VARCHAR"], "accesses": [{"type": "VARCHAR", "isAllowed": "BOOLEAN"}]}], '
    '"denyPolicyItems": [{"users": ["VARCHAR"]}]}]}'
)

_VALID = "coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)"

_POLICIES_CTE = f"""docs AS (
  SELECT export_id, host, exported_at, json_transform(body, '{_DOC_TYPE}') AS doc
  FROM policy_exports WHERE {_VALID}),
pol AS (
  SELECT export_id, host, exported_at, unnest(doc.policies) AS policy,
         unnest(range(len(doc.policies))) AS policy_pos
  FROM docs),
items AS (
  SELECT export_id, host, exported_at, policy_pos, policy.service AS service,
         unnest(policy.policyItems) AS item, unnest(range(len(policy.policyItems))) AS item_pos
  FROM pol),
users AS (
  SELECT export_id, host, exported_at, policy_pos, item_pos, service,
         unnest(item.users) AS "user", unnest(range(len(item.users))) AS user_pos
  FROM items)"""

POLICY_EXPORT_VALIDATE_SQL = f"""
SELECT export_id, {_VALID} AS valid_json,
       CASE WHEN {_VALID} THEN CAST(coalesce(json_array_length(json_extract(body, '$.policies')), 0) AS INTEGER) END
         AS policies
FROM policy_exports
"""

POLICY_ROWS_SQL = f"""
WITH {_POLICIES_CTE}
SELECT export_id, CAST(policy_pos AS INTEGER) AS policy_pos, policy.id AS policy_id, policy.service AS service,
       policy.name AS name, policy.isEnabled AS is_enabled, CAST(coalesce(len(policy.policyItems), 0) AS INTEGER) AS items
FROM pol
"""

POLICY_ITEM_USERS_SQL = f"""
WITH {_POLICIES_CTE}
SELECT export_id, CAST(policy_pos AS INTEGER) AS policy_pos, CAST(item_pos AS INTEGER) AS item_pos,
       CAST(user_pos AS INTEGER) AS user_pos, service, "user"
FROM users WHERE "user" IS NOT NULL
"""

POLICY_SERVICE_USERS_SQL = f"""
WITH {_POLICIES_CTE}
SELECT DISTINCT service, "user" FROM users WHERE "user" IS NOT NULL
"""

POLICY_USER_SERVICES_SQL = f"""
WITH {_POLICIES_CTE}
SELECT DISTINCT "user", service FROM users WHERE "user" IS NOT NULL
"""

POLICY_SERVICE_USER_COUNTS_SQL = f"""
WITH {_POLICIES_CTE}
SELECT service, count(DISTINCT "user") AS users FROM users WHERE "user" IS NOT NULL GROUP BY service
"""

POLICY_USER_ACCESS_TYPES_SQL = f"""
WITH {_POLICIES_CTE},
acc AS (SELECT i.service, i.item, unnest(i.item.accesses) AS a FROM items i
        JOIN pol p ON p.export_id = i.export_id AND p.policy_pos = i.policy_pos
        WHERE coalesce(p.policy.isEnabled, true)),
granted AS (SELECT service, item, a.type AS access_type FROM acc WHERE coalesce(a.isAllowed, false))
SELECT DISTINCT service, u AS "user", access_type
FROM (SELECT service, access_type, unnest(item.users) AS u FROM granted) WHERE u IS NOT NULL
"""

POLICY_CURRENT_SERVICE_USERS_SQL = f"""
WITH {_POLICIES_CTE},
cur AS (SELECT host, arg_max(export_id, (exported_at, export_id)) AS export_id FROM docs GROUP BY host)
SELECT DISTINCT u.host, u.service, u."user" FROM users u JOIN cur c ON c.host = u.host AND c.export_id = u.export_id
WHERE u."user" IS NOT NULL
"""

POLICY_ALLOW_DENY_CONFLICTS_SQL = f"""
WITH {_POLICIES_CTE},
deny AS (SELECT policy.service AS service, unnest(d.users) AS "user"
         FROM (SELECT policy, unnest(policy.denyPolicyItems) AS d FROM pol))
SELECT DISTINCT service, "user" FROM users WHERE "user" IS NOT NULL
INTERSECT
SELECT DISTINCT service, "user" FROM deny WHERE "user" IS NOT NULL
"""

POLICY_PAIR_HISTORY_SQL = f"""
WITH {_POLICIES_CTE}
SELECT service, "user", min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       count(DISTINCT export_id) AS exports
FROM users WHERE "user" IS NOT NULL GROUP BY service, "user"
"""
