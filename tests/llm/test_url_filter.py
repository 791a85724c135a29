from random import Random

import numpy as np
import pyarrow as pa

from siteloom.cli import discover_jobs, main
from siteloom.llm import jobs, sql
from siteloom.llm.url_filter import build_rule_index, apply_url_rules, probe_shard
from tests.llm.corpus import (
    assert_equals_sql,
    assert_input_columns_preserved,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan
from tests.support.tables import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"


def test_sample_verdicts_match_reference_sql(spark, sample):
    assert_equals_sql(
        jobs.url_verdicts(spark, sample.folder), sql.URL_VERDICTS, sample.folder
    )


def test_cli_accepts_custom_rules(spark, corpus):
    folder = corpus(pages=[(1, "http://a.example/x"), (2, "http://b.example/x")])
    spark.createDataFrame([("B.example", None, "block")], RULE_SCHEMA).write.parquet(
        f"{folder}/rules"
    )
    main(
        [
            "url_verdicts",
            f"--input={folder}",
            f"--output={folder}",
            f"--rules={folder}/rules",
        ],
        discover_jobs(jobs),
    )
    verdicts_df = spark.read.parquet(f"{folder}/url_verdicts").select(
        "page_id", "verdict"
    )
    assert_same_rows(verdicts_df, [(1, "allow"), (2, "block")])


def test_handles_edge_case_urls(spark, corpus):
    long_host = "a." * 100_000 + "com"
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "HTTP://É.Example.COM/en/\n?x#y": (
            "É.example.com",
            "/en/\n",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://x.net:80/fr/": ("x.net:80", "/fr/", None, "allow"),
        "?://net/fr/://com/": ("net", "/fr/://com/", "net/fr/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        f"x://{long_host}/": (long_host, "/", "com/", "allow"),
    }
    verdicts_df = jobs.url_verdicts(
        spark, corpus(pages=[(None, url) for url in expected] * 2)
    )
    assert_same_rows(verdicts_df.drop("page_id"), [*expected.values()] * 2)


def test_handles_empty_input_and_no_valid_rules(spark, corpus):
    assert jobs.url_verdicts(spark, corpus()).collect() == []
    invalid_rules_df = spark.createDataFrame(
        [(None, "/", "block"), ("a.co", "m/", "allow"), ("a.com", "/", None)],
        RULE_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        spark.createDataFrame([("http://a.com/",)], "url string"),
        build_rule_index(invalid_rules_df),
        "block",
    )
    assert verdicts_df.select("rule", "verdict").collect() == [(None, "block")]


def test_sharded_rule_index_matches_brute_force(spark):
    rng = Random(3)

    def generate_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "net"], k=rng.randint(2, max_parts))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ] + [("a.a", None, "block")]
    urls = [generate_host_and_path(5) for _ in range(1500)]

    def build_expected_row(host, path):
        matching_rules = [
            (
                len(domain + (prefix or "")),
                len(domain),
                domain + (prefix or ""),
                verdict,
            )
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix or "")
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]

    index = build_rule_index(
        spark.createDataFrame(rules, RULE_SCHEMA), entries_per_shard=150
    )
    urls_df = spark.createDataFrame(
        [(f"https://{host}{path}",) for host, path in urls], "url string"
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(urls_df, "host", "rule"), index
    )
    assert len(index.files) > 2 and "Exchange" not in get_physical_plan(verdicts_df)
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [build_expected_row(*url) for url in urls],
    )
    assert_input_columns_preserved(verdicts_df)


def test_resolves_hash_collisions_by_string_comparison():
    shard = pa.record_batch(
        {
            "key": [-1, 5, 5, 5],
            "entry": [*"zabc"],
            "verdict": ["block", "allow", "allow", "block"],
        }
    )
    matches = probe_shard(
        shard, np.array([5, 5, 5, -1, 9]), pa.array(["c", "a", "unlisted", "b", "z"])
    )
    assert dict(matches) == {"a": "allow", "c": "block"}
