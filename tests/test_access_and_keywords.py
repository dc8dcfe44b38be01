"""Effective access, access changes and keywords, with results written by hand or by plain loops.

All policies and lines here are made up for the tests.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime


from kiln.plans import keywords, policy, policy_access
from tests.compare import duckdb_rows

EXPORTS = "export_id long, exported_at timestamp, host string, body string"


def item(users, *types, groups=(), allowed=True):
    return {"users": users, "groups": list(groups), "accesses": [{"type": t, "isAllowed": allowed} for t in types]}


def ranges(**keys):
    """Ranges by key: text, ``!`` before it for all others, ``/**`` after it for all below."""
    found = {}
    for key, values in keys.items():
        found[key] = {
            "values": [v.removeprefix("!").removesuffix("/**") for v in values.split()],
            "isExcludes": values.startswith("!"),
            "isRecursive": values.endswith("/**"),
        }
    return found


def made_policy(resources, allow=(), deny=(), **more):
    return {"service": "s", "isEnabled": True, "resources": resources, "policyItems": list(allow), "denyPolicyItems": list(deny)} | more


def access(spark, cases):
    """The effective access of each case's policies, each case on a host of its own."""
    rows = [(i, datetime(2024, 1, 1), str(i), json.dumps({"policies": policies})) for i, policies in enumerate(cases)]
    found = policy_access.effective_access(spark.createDataFrame(rows, EXPORTS)).collect()
    short = lambda text: " ".join(
        f"{k}={'!' * v['isExcludes']}{' '.join(v['values'])}{'/**' * v['isRecursive']}" for k, v in sorted(json.loads(text).items())
    )
    rows = [(r.host, (r.grantee, r.access_type, short(r.resource), [short(e) for e in r.except_on])) for r in found]
    return [sorted(row for host, row in rows if host == str(i)) for i in range(len(cases))]


def test_denies_take_away_all_or_part(spark):
    allow = made_policy(ranges(path="/a/**"), [item(["u", "u", None], "read", "write"), item(["v"], "read"), item(["w"], "read", allowed=False)])
    cases = {
        "*": None, "/a/**": None, "/a": ["path=/a"], "/a/b": ["path=/a/b"], "/ab": [], "/b/**": [],
        "!/b": None, "!/a/b": ["path=!/a/b"], "!/a/**": [], "!*": [],
    }
    denies = [made_policy(ranges(path=denied), deny=[item(["v"], "read")]) for denied in cases]
    alone, *others = access(spark, [[allow], *([allow, deny] for deny in denies)])
    of_u = [("u", "read", "path=/a/**", []), ("u", "write", "path=/a/**", [])]
    assert alone == [*of_u, ("v", "read", "path=/a/**", [])]
    for found, (denied, left) in zip(others, cases.items()):
        assert found == of_u + ([] if left is None else [("v", "read", "path=/a/**", left)]), denied


def test_keys_exclusions_and_disabled_policies(spark):
    allow = made_policy(ranges(table="!t1 t2", column="c"), [item(["u"], "read", groups=["g"])])
    whole = "column=c table=!t1 t2"
    deny = lambda **keys: made_policy(ranges(**keys), deny=[item(["u"], "read")])
    cases = [
        ([], None), ([allow | {"isEnabled": False}], None), ([allow | {"resources": {}}], None), ([allow], []),
        ([allow, deny(table="t1")], []), ([allow, deny(table="t3", column="d")], []),
        ([allow, deny(table="t3")], ["table=t3"]), ([allow, deny(table="!t3")], ["table=!t3"]),
        ([allow, deny(column="c", row="r")], ["column=c row=r"]),
        ([allow, deny(table="!t1")], None), ([allow, deny(column="c")], None), ([allow, deny(table="*", column="*")], None),
        ([allow, deny(column="c") | {"isEnabled": False}], []), ([allow, deny(column="c") | {"service": None}], []),
    ]
    for found, (policies, left) in zip(access(spark, [policies for policies, _ in cases]), cases):
        assert [r for r in found if r[0] == "u"] == ([] if left is None else [("u", "read", whole, left)]), policies
        assert [r[0] for r in found if r[0] == "g"] == ["g"] * (allow in policies)


def test_changes_between_exports(spark):
    body = lambda *pairs: json.dumps({"policies": [{"service": s, "policyItems": [{"users": u}]} for s, u in pairs]})
    rows = [
        (9, datetime(2024, 1, 1), "h", body(("s", ["a", "b"]), (None, ["a"]))),
        (3, datetime(2024, 1, 2, 1), "h", body(("s", ["b", "b", "c"]), (None, ["a"]))),
        (4, datetime(2024, 1, 2, 1), "h", body(("s", ["b"]))[:-1]),
        (5, datetime(2024, 1, 2, 1), "h", "{}"),
        (1, datetime(2024, 3, 1), "h", body(("s", ["b"]))),
        (2, datetime(2024, 1, 1), "H", body(("s", ["z"]))),
    ]
    exports = spark.createDataFrame(rows, EXPORTS)
    found = policy_access.access_changes(policy.parse_exports(exports).where("valid_json")).collect()
    assert sorted((tuple(r) for r in found), key=repr) == sorted(
        [
            ("h", 3, 9, "s", "a", "removed"), ("h", 3, 9, "s", "c", "added"), ("h", 5, 3, None, "a", "removed"),
            ("h", 5, 3, "s", "b", "removed"), ("h", 5, 3, "s", "c", "removed"), ("h", 1, 5, "s", "b", "added"),
        ],
        key=repr,
    )


def test_changes_lead_from_first_to_current_pairs(spark, sf001):
    valid = policy.valid_documents(spark, sf001)
    pairs = defaultdict(set)
    for r in policy.item_users(valid).select("export_id", "service", "user").collect():
        pairs[r.export_id].add((r.service, r.user))
    order = defaultdict(list)
    for r in valid.select("host", "exported_at", "export_id").collect():
        order[r.host].append((r.exported_at, r.export_id))
    expected = set()
    for host, exports in order.items():
        for (_, before), (_, now) in zip(sorted(exports), sorted(exports)[1:]):
            expected |= {(host, now, before, *p, "added") for p in pairs[now] - pairs[before]}
            expected |= {(host, now, before, *p, "removed") for p in pairs[before] - pairs[now]}
    found = [tuple(r) for r in policy_access.policy_access_changes(spark, sf001).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_keywords_equal_plain_counts(spark, sf0001, odd_dir):
    edge = lambda c: unicodedata.category(c)[0] not in "LN"
    for data_dir in (sf0001, odd_dir):
        documents = defaultdict(Counter)
        for doc_id, line in duckdb_rows(data_dir, "SELECT doc_id, line FROM text_lines")[1]:
            for piece in re.split(r"\s+", line or ""):
                word = piece.lower()
                while word and edge(word[0]):
                    word = word[1:]
                while word and edge(word[-1]):
                    word = word[:-1]
                if word:
                    documents[doc_id][word] += 1
        spread = Counter(w for words in documents.values() for w in words)
        expected = {}
        for doc_id, words in documents.items():
            scores = {w: n * math.log(len(documents) / spread[w]) for w, n in words.items() if spread[w] < len(documents)}
            for word, score in scores.items():
                rank = 1 + sum(round(s, 9) > round(score, 9) for s in scores.values())
                if rank <= 10:
                    expected[doc_id, word] = (words[word], round(score, 6), rank)
        found = keywords.text_document_keywords(spark, data_dir).collect()
        assert {(r.doc_id, r.word): (r["count"], round(r.score, 6), r["rank"]) for r in found} == expected
        assert len(found) == len(expected)
