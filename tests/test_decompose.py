"""Decompositions: every split is lossless, keys hold, and the edge cases behave."""

from __future__ import annotations

import random

from relnorm.model import FD, JD, MVD, NormalForm, Relation
from relnorm.operators.audit import audit_2nf, audit_3nf, audit_bcnf, highest_normal_form
from relnorm.operators.checks import check_fd, check_key
from relnorm.operators.decompose import split_quarantine, synthesize_3nf, to_1nf, to_2nf, to_4nf, to_5nf, to_bcnf
from relnorm.operators.relational import check_lossless
from relnorm.plans.pipeline import normalize
from tests.conftest import rows_of


def lossless(original, decomposition) -> bool:
    r = check_lossless(original.distinct(), list(decomposition)).first()
    return r["missing"] == 0 and r["spurious"] == 0


def test_2nf_moves_stranded_columns(spark):
    df = spark.createDataFrame([(1, 1, 10, "n1"), (1, 2, 10, "n1"), (2, 1, 20, "n2")], "o int, p int, c int, n string")
    d = to_2nf(df, ["o", "p"], [FD(["o"], ["c"]), FD(["c"], ["n"])])
    assert {r.name: r.columns for r in d} == {"o_relation": ("o", "c", "n"), "o_p_main_relation": ("o", "p")}
    assert lossless(df, d)


def test_3nf_with_mutual_fds_is_lossless(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, "a", "b"), (3, "c", "d")], "k int, a string, b string")
    fds = [FD(["k"], ["a"]), FD(["a"], ["b"]), FD(["b"], ["a"])]
    d = synthesize_3nf(df, ["k"], fds)
    assert len(d) == 2
    assert lossless(df, d)


def test_3nf_synthesis_of_random_consistent_table(spark):
    rnd = random.Random(7)
    # Made-up orders where order -> customer and customer -> region hold by construction.
    cust_region = {c: rnd.choice(["N", "S", None]) for c in range(6)}
    order_cust = {o: rnd.randrange(6) for o in range(15)}
    rows = [(o, p, order_cust[o], cust_region[order_cust[o]], rnd.randrange(3)) for o in range(15) for p in range(rnd.randrange(1, 4))]
    rows = list({(o, p, c, r, 1) for o, p, c, r, _ in rows})
    df = spark.createDataFrame(rows, "o int, p int, c int, r string, q int")
    fds = [FD(["o", "p"], ["q"]), FD(["o"], ["c"]), FD(["c"], ["r"])]
    d = synthesize_3nf(df, ["o", "p"], fds)
    assert sorted(r.name for r in d) == ["c_relation", "o_p_relation", "o_relation"]
    assert lossless(df, d)
    for r in d:
        assert check_key(r.df, r.key).count() == 0


def test_bcnf_reports_lost_fd(spark):
    df = spark.createDataFrame([(1, 10, 100), (2, 10, 100), (1, 20, 200)], "p int, n int, s int")
    fds = [FD(["p", "n"], ["s"]), FD(["s"], ["n"])]
    d = to_bcnf([Relation("t", df, ("p", "n"))], fds)
    assert {r.name: r.key for r in d} == {"s_BCNF_relation": ("s",), "p_n_final_relation": ("p", "s")}
    assert [fd.label() for fd in d.lost_fds] == ["p,n->s"]
    assert lossless(df, d)
    audit = {tuple(r["lhs"]): r for r in audit_bcnf(df, fds).collect()}
    assert audit[("s",)]["fails_bcnf"] and not audit[("p", "n")]["fails_bcnf"]


def test_1nf_list_cleaning(spark):
    cells = ["{a, b}", "{b,a,a}", "{a}\u00a0", "{}", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "k int, tags string")
    d = to_1nf(df, ["k"], [FD(["k"], ["tags"])])
    child = d.relations["tags_relation"].df
    per_key = {k: 0 for k in range(5)}
    for r in child.collect():
        per_key[r["k"]] += 1
    assert per_key == {0: 2, 1: 2, 2: 1, 3: 0, 4: 0}
    assert d.relations["BaseTable_1NF"].columns == ("k",)


def test_two_list_columns_with_one_determinant(spark):
    df = spark.createDataFrame([(1, 7, "{a, b}", "{x, y}"), (2, 7, "{a, b}", "{x, y}")], "o int, d int, l1 string, l2 string")
    d = to_1nf(df, ["o"], [FD(["d"], ["l1", "l2"])])
    assert sorted(d.relations) == ["BaseTable_1NF", "l1_relation", "l2_relation"]
    assert d.relations["l1_relation"].key == ("d", "l1")
    assert d.relations["l2_relation"].df.count() == 2


def test_quarantine_removes_whole_groups(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "x int, y string")
    kept, bad = split_quarantine(df, [FD(["x"], ["y"])])
    assert rows_of(kept) == [(2, "c")]
    assert bad.count() == 4
    assert check_fd(kept, ["x"], ["y"]).count() == 0


def test_4nf_split_only_when_mvd_holds(spark):
    full = spark.createDataFrame([(1, "a", "p"), (1, "a", "q"), (1, "b", "p"), (1, "b", "q")], "x int, y string, z string")
    d = to_4nf(Relation("t", full, ("x", "y", "z")), [MVD(["x"], ["y"])])
    assert sorted(r.name for r in d) == ["x_4NF_relation", "x_final_relation"]
    assert lossless(full, d)
    broken = full.filter("not (y = 'b' and z = 'q')")
    d2 = to_4nf(Relation("t", broken, ("x", "y", "z")), [MVD(["x"], ["y"])])
    assert [r.name for r in d2] == ["t"] and d2.relations["t"].columns == ("x", "y", "z")


def test_5nf_split_on_holding_jd(spark):
    rows = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 1)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    jd = JD([("a", "b"), ("b", "c"), ("a", "c")])
    d = to_5nf(Relation("t", df, ("a", "b", "c")), [jd])
    assert sorted(r.name for r in d) == ["a_b_5NF_relation", "a_c_5NF_relation", "b_c_5NF_relation"]
    broken = spark.createDataFrame(rows[:3], "a int, b int, c int")
    assert [r.name for r in to_5nf(Relation("t", broken, ("a", "b", "c")), [jd])] == ["t"]


def test_audits_and_highest_form(spark):
    df = spark.createDataFrame([(1, "x", "c1", "n1"), (1, "y", "c1", "n1"), (2, "x", "c2", "n1")],
                               "o int, p string, c string, n string")
    fds = [FD(["o"], ["c"]), FD(["c"], ["n"])]
    a2 = {tuple(r["lhs"]): r for r in audit_2nf(df, ["o", "p"], fds).collect()}
    assert a2[("o",)]["partial"] and a2[("o",)]["redundant_rows"] == 1
    a3 = {tuple(r["lhs"]): r["kind"] for r in audit_3nf(df, ["o", "p"], fds).collect()}
    assert a3 == {("o",): "partial", ("c",): "transitive"}
    h = highest_normal_form(df, ["o", "p"], fds).first()
    assert (h["highest_form"], h["first_failure"]) == ("1NF", "2NF")
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    h2 = highest_normal_form(clean, ["k"], [FD(["k"], ["v"])]).first()
    assert (h2["highest_form"], h2["first_failure"]) == ("5NF", None)


def test_normalize_is_idempotent_and_lossless(spark):
    # Made-up order lines with one inconsistent order (two customers for order 3).
    rows = [(1, 1, " c1", "{a, b}"), (1, 2, "c1", "{a, b}"), (2, 1, "c2", "NULL"), (3, 1, "c1", "{c}"), (3, 2, "c2", "{c}")]
    df = spark.createDataFrame(rows, "o int, p int, c string, tags string")
    from relnorm.plans.pipeline import prepare_rows

    n = normalize(prepare_rows(df), ["o", "p"], [FD(["o"], ["c", "tags"])])
    assert n.lists == ["tags"]
    assert n.quarantine.count() == 2
    assert sorted(r.name for r in n.all_relations) == ["o_p_main_relation", "o_relation", "tags_relation"]
    flat = n.kept.drop("tags")
    assert check_lossless(flat, n.relations).first()["lossless"]
    again = normalize(n.relations[0].df, ("o",), [FD(["o"], ["c"])], lists=[], target=NormalForm.THIRD)
    assert [r.columns for r in again.relations] == [n.relations[0].columns]


def test_commas_in_a_key_are_no_list(spark):
    df = spark.createDataFrame([("Smith, J", "{a, b}", 1), ("Jones", "a", 2)], "name string, tags string, n int")
    made = to_1nf(df, ["name"], [FD(["name"], ["tags", "n"])])
    assert {name: r.df.count() for name, r in made.relations.items()} == {"BaseTable_1NF": 2, "tags_relation": 3}
