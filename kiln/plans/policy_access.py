"""What access policies amount to: who can do what now, and what changed between exports.

Both jobs read each host's exports in the order of ``exported_at``, then ``export_id``, and skip
malformed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructField, StructType

from kiln.plans.policy import ACCESS, STRICT_JSON, is_json_object, item_users, valid_documents
from kiln.sources.tables import read_table

RESOURCE = StructType(
    [
        StructField("values", ArrayType(StringType())),
        StructField("isExcludes", BooleanType()),
        StructField("isRecursive", BooleanType()),
    ]
)
GRANT_ITEM = StructType(
    [
        StructField("users", ArrayType(StringType())),
        StructField("groups", ArrayType(StringType())),
        StructField("accesses", ArrayType(ACCESS)),
    ]
)
GRANT_POLICY = StructType(
    [
        StructField("service", StringType()),
        StructField("isEnabled", BooleanType()),
        StructField("resources", MapType(StringType(), RESOURCE)),
        StructField("policyItems", ArrayType(GRANT_ITEM)),
        StructField("denyPolicyItems", ArrayType(GRANT_ITEM)),
    ]
)
GRANT_DOCUMENT = StructType([StructField("policies", ArrayType(GRANT_POLICY))])

GRANTEE = ["host", "service", "grantee_type", "grantee", "access_type"]


# --------------------------------------------------------------------------- effective access


def _within(value: Column, value_below: Column, other: Column, other_below: Column) -> Column:
    """Whether ``other`` covers all of ``value``; the flags say if what lies below a path counts."""
    same = (value == other) & (other_below | ~value_below)
    return (other == "*") | same | (other_below & value.startswith(F.concat(other, F.lit("/"))))


def _meet(a: Column, a_below: Column, b: Column, b_below: Column) -> Column:
    """Whether two values have anything in common."""
    inside = (a_below & b.startswith(F.concat(a, F.lit("/")))) | (b_below & a.startswith(F.concat(b, F.lit("/"))))
    return (a == "*") | (b == "*") | (a == b) | inside


def _covers(deny: Column, allow: Column) -> Column:
    """Whether a denied range of one resource key covers the whole allowed range."""
    within = lambda x, x_of, y, y_of: _within(x, x_of["isRecursive"], y, y_of["isRecursive"])
    listed = F.forall(allow["values"], lambda a: F.exists(deny["values"], lambda d: within(a, allow, d, deny)))
    all_but = F.forall(
        allow["values"],
        lambda a: (a != "*") & ~F.exists(deny["values"], lambda d: _meet(a, allow["isRecursive"], d, deny["isRecursive"])),
    )
    holes = F.forall(deny["values"], lambda d: F.exists(allow["values"], lambda a: within(d, deny, a, allow)))
    return (
        F.when(deny["isExcludes"] & allow["isExcludes"], holes)
        .when(deny["isExcludes"], all_but)
        .when(allow["isExcludes"], F.array_contains(deny["values"], "*"))
        .otherwise(listed)
    )


def _touches(deny: Column, allow: Column) -> Column:
    """Whether a denied range of one resource key takes anything from the allowed range."""
    outside = lambda x, y: F.exists(
        x["values"], lambda a: ~F.exists(y["values"], lambda b: _within(a, x["isRecursive"], b, y["isRecursive"]))
    )
    both = F.exists(
        allow["values"],
        lambda a: F.exists(deny["values"], lambda d: _meet(a, allow["isRecursive"], d, deny["isRecursive"])),
    )
    return (
        F.when(deny["isExcludes"] & allow["isExcludes"], F.lit(True))
        .when(deny["isExcludes"], outside(allow, deny))
        .when(allow["isExcludes"], outside(deny, allow))
        .otherwise(both)
    )


def _every_key(deny: Column, allow: Column, test) -> Column:
    """``test`` for each key of a denied resource. A key that the allowed one lacks is unlimited."""
    unlimited = F.struct(
        F.array(F.lit("*")).alias("values"), F.lit(False).alias("isExcludes"), F.lit(True).alias("isRecursive")
    )
    ranges = F.map_from_entries(allow)
    paired = F.transform(
        deny,
        lambda d: F.named_struct(F.lit("deny"), d["value"], F.lit("allow"), F.coalesce(ranges[d["key"]], unlimited)),
    )
    return F.forall(paired, lambda p: test(p["deny"], p["allow"]))


def _grants(policies: DataFrame, items: str) -> DataFrame:
    """One row per grantee, access type and resource of the allow or deny ``items``."""
    tidy = F.transform(
        F.map_entries("policy.resources"),
        lambda e: F.named_struct(
            F.lit("key"),
            e["key"],
            F.lit("value"),
            F.named_struct(
                F.lit("values"),
                F.array_sort(F.array_distinct(F.filter(e["value"]["values"], lambda v: v.isNotNull()))),
                F.lit("isExcludes"),
                F.coalesce(e["value"]["isExcludes"], F.lit(False)),
                F.lit("isRecursive"),
                F.coalesce(e["value"]["isRecursive"], F.lit(False)),
            ),
        ),
    )
    named = lambda kind, names: F.transform(
        F.coalesce(names, F.array().cast("array<string>")), lambda n: F.named_struct(F.lit("type"), F.lit(kind), F.lit("name"), n)
    )
    listed = policies.select(
        "host", "policy.service", F.array_sort(tidy).alias("resource"), F.explode(f"policy.{items}").alias("item")
    ).where("size(resource) > 0 AND forall(resource, r -> r.value.values IS NOT NULL)")
    grantees = F.explode(F.concat(named("user", F.col("item.users")), named("group", F.col("item.groups")))).alias("to")
    accesses = listed.select("host", "service", "resource", F.col("item.accesses").alias("accesses"), grantees)
    return (
        accesses.select("host", "service", "resource", "to", F.explode("accesses").alias("access"))
        .where("access.isAllowed AND to.name IS NOT NULL AND access.type IS NOT NULL")
        .select(
            "host", "service", F.col("to.type").alias("grantee_type"), F.col("to.name").alias("grantee"),
            F.col("access.type").alias("access_type"), "resource",
        )
        .distinct()
    )


def effective_access(exports: DataFrame) -> DataFrame:
    """Who can do what on which resource, by each host's latest well-formed export.

    One row per host, service, user or group, access type and resource that an enabled policy
    allows and no enabled policy denies altogether. ``except_on`` lists the denied resources that
    take away a part of it. A deny beats every allow. Group members aren't known to the exports,
    so groups have rows of their own.

    A resource is JSON text with the range of each of its keys: the listed values, or all but
    those with ``isExcludes``, and with ``isRecursive`` everything below them. ``*`` stands for
    every value, and so does a key that a resource doesn't have. Policies without resources grant
    nothing.
    """
    valid = exports.where(is_json_object(F.col("body")))
    latest = valid.groupBy("host").agg(F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id"))
    document = F.from_json("body", GRANT_DOCUMENT, STRICT_JSON)
    current = valid.join(latest, ["host", "export_id"], "left_semi").select("host", F.explode(document["policies"]).alias("policy"))
    enabled = current.where("coalesce(policy.isEnabled, true)")
    denied = _grants(enabled, "denyPolicyItems").groupBy(*GRANTEE).agg(F.collect_set("resource").alias("denied"))
    allowed = _grants(enabled, "policyItems").withColumnRenamed("resource", "allowed").alias("a")
    # A missing service is a service of its own.
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"d.{c}")) for c in GRANTEE]
    met = allowed.join(denied.alias("d"), same[0] & same[1] & same[2] & same[3] & same[4], "left")
    left = met.where(~F.coalesce(F.exists("denied", lambda d: _every_key(d, F.col("allowed"), _covers)), F.lit(False)))
    touching = F.filter("denied", lambda d: _every_key(d, F.col("allowed"), _touches))
    text = lambda resource: F.to_json(F.map_from_entries(resource))
    except_on = F.array_sort(F.transform(F.coalesce(touching, F.array()), text))
    return left.select(*(f"a.{c}" for c in GRANTEE), text(F.col("allowed")).alias("resource"), except_on.alias("except_on"))


def policy_effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can do what on which resource now, by the policies of all hosts."""
    return effective_access(read_table(spark, data_dir, "policy_exports"))


# --------------------------------------------------------------------------- changes


def successive_exports(valid_docs: DataFrame) -> DataFrame:
    """``export_id`` and ``previous_export_id`` of each export but a host's first.

    Days are put in order first and exports within a day second, so one window never holds all
    exports of a busy host.
    """
    exports = valid_docs.select("host", "export_id", "exported_at", F.to_date("exported_at").alias("day"))
    within = Window.partitionBy("host", "day").orderBy("exported_at", "export_id")
    days = exports.groupBy("host", "day").agg(F.max_by("export_id", F.struct("exported_at", "export_id")).alias("last"))
    before = F.lag("last").over(Window.partitionBy("host").orderBy("day")).alias("before")
    previous = F.coalesce(F.lag("export_id").over(within), "before").alias("previous_export_id")
    linked = exports.join(days.select("host", "day", before), ["host", "day"]).select("host", "export_id", previous)
    return linked.where("previous_export_id IS NOT NULL")


def access_changes(valid_docs: DataFrame) -> DataFrame:
    """Service and user pairs that an export has and its host's previous one lacks, or the other
    way round. Each pair is counted for its own export and for the one after it."""
    links = successive_exports(valid_docs)
    pairs = item_users(valid_docs).select("export_id", "service", "user")
    later = links.join(pairs, "export_id").withColumn("is_later", F.lit(True))
    earlier = links.join(pairs.withColumnRenamed("export_id", "previous_export_id"), "previous_export_id")
    sides = later.unionByName(earlier.withColumn("is_later", F.lit(False)))
    found = sides.groupBy("host", "export_id", "previous_export_id", "service", "user").agg(
        F.bool_or("is_later").alias("now"), F.bool_and("is_later").alias("only_now")
    )
    change = F.when(F.col("only_now"), "added").when(~F.col("now"), "removed").alias("change")
    return found.where("only_now OR NOT now").select("host", "export_id", "previous_export_id", "service", "user", change)


def policy_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service and user pairs each export added or removed."""
    return access_changes(valid_documents(spark, data_dir))
