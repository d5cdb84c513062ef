"""Relationship-graph operators over precomputed ego networks.

``party_relations`` holds, for each root company, the edges around it up to
degree 2; each end carries a key, a name, a degree and a person flag. The
operators below turn edges into per-end rows and bounded joins; none of them
builds all pairs within a group, and only ``linked_groups`` takes several turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.functions.clean import strip_ws
from corpflow.session import cut_lineage


def party_ends(relations: DataFrame) -> DataFrame:
    """Both ends of every edge as rows: (corp_code, key, name, degree, isperson, end, position)."""
    source = relations.select(
        "corp_code", F.col("source_key").alias("key"), F.col("source_name").alias("name"),
        F.col("source_degree").alias("degree"), F.col("source_isperson").alias("isperson"),
        F.lit("source").alias("end"), "position")
    destination = relations.select(
        "corp_code", F.col("destination_key").alias("key"), F.col("destination_name").alias("name"),
        F.col("destination_degree").alias("degree"), F.col("destination_isperson").alias("isperson"),
        F.lit("destination").alias("end"), "position")
    return source.unionByName(destination)


def ego_neighbors(relations: DataFrame, max_degree: int = 2, companies_only: bool = True) -> DataFrame:
    """Distinct parties around each root within ``max_degree`` (degree >= 1).

    One row per (corp_code, party_key): the smallest degree the key has at the
    root, and the smallest trimmed name seen with that key at that degree.
    """
    ends = party_ends(relations).where(F.col("degree").between(1, max_degree))
    if companies_only:
        ends = ends.where(F.col("isperson") == 0)
    best = ends.groupBy("corp_code", "key").agg(
        F.min(F.struct("degree", strip_ws("name").alias("name"))).alias("best"))
    return best.select(
        "corp_code", F.col("key").alias("party_key"), F.col("best.name").alias("party_name"),
        F.col("best.degree").cast("int").alias("degree"))


def neighbor_profile(holdings: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per company: investees, distinct investor and investee regions, and whether any neighbour is listed.

    ``holdings`` is (holder, target); ``attrs`` is (key, region, is_listed).
    """
    a = attrs.select(F.col("key"), F.col("region"), F.col("is_listed"))
    down = holdings.join(a.withColumnRenamed("key", "target"), "target", "left").groupBy(F.col("holder").alias("key")).agg(
        F.count_distinct("target").alias("n_investees"), F.count_distinct("region").alias("n_investee_regions"),
        F.max(F.coalesce("is_listed", F.lit(0))).alias("_listed_down"))
    up = holdings.join(a.withColumnRenamed("key", "holder"), "holder", "left").groupBy(F.col("target").alias("key")).agg(
        F.count_distinct("region").alias("n_investor_regions"), F.max(F.coalesce("is_listed", F.lit(0))).alias("_listed_up"))
    both = down.join(up, "key", "full")
    return both.select("key", F.coalesce("n_investees", F.lit(0)).alias("n_investees"),
                       F.coalesce("n_investee_regions", F.lit(0)).alias("n_investee_regions"),
                       F.coalesce("n_investor_regions", F.lit(0)).alias("n_investor_regions"),
                       F.greatest(F.coalesce("_listed_down", F.lit(0)), F.coalesce("_listed_up", F.lit(0))).alias("has_listed_neighbor"))


def subsidiaries(holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Unlisted companies held by a listed one, plus branches named ``<listed name>...分公司``.

    ``holdings`` is (holder, target); ``companies`` is (key, name, is_listed).
    Returns (parent, child, kind).
    """
    listed = companies.where(F.col("is_listed") == 1).select(F.col("key").alias("holder"), F.col("name").alias("parent_name"))
    unlisted = companies.where(F.coalesce(F.col("is_listed"), F.lit(0)) == 0).select(F.col("key").alias("target"))
    held = holdings.join(listed, "holder").join(unlisted, "target").select(
        F.col("holder").alias("parent"), F.col("target").alias("child"), F.lit("held").alias("kind"))
    branch_names = companies.where(F.col("name").endswith("分公司")).select(
        F.col("key").alias("child"), F.regexp_replace("name", r"[^公司]{0,8}分公司$", "").alias("parent_name"))
    branches = branch_names.join(listed, "parent_name").select(
        F.col("holder").alias("parent"), "child", F.lit("branch").alias("kind"))
    return held.unionByName(branches).distinct()


def ownership_flags(paths: DataFrame, final_share: float = 0.25, controller_share: float = 0.05) -> DataFrame:
    """Beneficial-ownership flags per (company, holder) from path stakes.

    ``paths`` is (company, holder, stake, is_ultimate, is_controller), with
    the path percentage already multiplied out. Final beneficiary: ultimate
    and over ``final_share``; actual beneficiary: ultimate and controller;
    controller: stake at least ``controller_share``; has_investments: the
    holder holds some other company.
    """
    investors = paths.select(F.col("holder").alias("_h"), F.col("company").alias("_c")).distinct()
    invests = investors.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    joined = paths.join(invests, paths.holder == invests._h, "left")
    ultimate = F.coalesce(F.col("is_ultimate") == 1, F.lit(False))
    return joined.select(
        "company", "holder", "stake",
        F.when(ultimate & (F.col("stake") > final_share), 1).otherwise(0).alias("final_beneficiary"),
        F.when(ultimate & F.coalesce(F.col("is_controller") == 1, F.lit(False)), 1).otherwise(0).alias("actual_beneficiary"),
        F.when(F.col("stake") >= controller_share, 1).otherwise(0).alias("controller"),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) > 1, 1).otherwise(0).alias("has_investments"))


def linked_groups(pairs: DataFrame) -> DataFrame:
    """Groups of keys that are linked directly or through others: (``node``, ``root``), the root being the greatest key.

    ``pairs`` has two key columns; keys that occur in no pair are left out.
    Each turn a key takes the greatest root among its neighbours, and then that
    root's own, so chains shorten quickly. Every turn is checkpointed.
    """
    pairs = pairs.toDF("a", "b").where("a <> b")
    links = cut_lineage(pairs.union(pairs.select("b", "a")).distinct())
    roots = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.greatest(F.max("b"), F.col("a")).alias("root")))
    while True:
        near = links.join(roots, links["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.max("root").alias("near"))
        taken = roots.join(near, "node").select("node", "root", F.greatest("root", "near").alias("taken"))
        further = roots.select(F.col("node").alias("taken"), F.col("root").alias("further"))
        moved = cut_lineage(taken.join(further, "taken").select("node", "root", F.greatest("taken", "further").alias("new")))
        roots = moved.select("node", F.col("new").alias("root"))
        if moved.where("new <> root").limit(1).count() == 0:
            return roots


def person_ids(posts: DataFrame) -> DataFrame:
    """One id for each person whose name a company lists under several keys: (``person_key``, ``person_id``).

    ``posts`` has ``company_key``, ``person_key`` and ``name``. Keys with the
    same name at one company belong together, and so do those that are linked
    through other keys; the id is the greatest of them. Each key is linked to
    the greatest of its name there, never to all others.
    """
    named = posts.where("name IS NOT NULL").select("company_key", "name", "person_key").distinct()
    greatest = named.groupBy("company_key", "name").agg(F.max("person_key").alias("greatest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = linked_groups(named.join(greatest, ["company_key", "name"]).select("person_key", "greatest"))
    return posts.select("person_key").distinct().join(groups.withColumnRenamed("node", "person_key"), "person_key", "left").select(
        "person_key", F.coalesce("root", "person_key").alias("person_id"))


def person_affiliations(ties: DataFrame) -> DataFrame:
    """What each company's people do elsewhere, one row per company and person.

    ``ties`` has ``person_id``, ``company_key``, ``post`` and ``investment``
    (0/1) and ``degree``, which ranks the posts. Returns ``n_posts`` and
    ``n_investments`` in other companies, and ``nearest_post``: the other
    company with the post of least degree, then of least key. A person's
    companies are totalled once, less the one at hand, and of the nearest posts
    two are kept, so no pairs of companies are built.
    """
    near = F.min(F.when(F.col("post") == 1, F.col("degree"))).alias("degree")
    own = cut_lineage(ties.groupBy("person_id", "company_key").agg(F.max("post").alias("post"), F.max("investment").alias("investment"), near))
    posts = own.where("post = 1").select("person_id", F.struct("degree", "company_key").alias("at"))
    first = posts.groupBy("person_id").agg(F.min("at").alias("first"))
    second = posts.join(first, "person_id").where("at.company_key <> first.company_key").groupBy("person_id").agg(F.min("at").alias("second"))
    totals = own.groupBy("person_id").agg(F.sum("post").alias("posts"), F.sum("investment").alias("investments"))
    rows = own.join(totals.join(first, "person_id", "left").join(second, "person_id", "left"), "person_id")
    is_first = F.coalesce(F.col("first.company_key") == F.col("company_key"), F.lit(False))
    return rows.select(
        "company_key", "person_id", (F.col("posts") - F.col("post")).cast("long").alias("n_posts"),
        (F.col("investments") - F.col("investment")).cast("long").alias("n_investments"),
        F.when(is_first, F.col("second.company_key")).otherwise(F.col("first.company_key")).alias("nearest_post"))
