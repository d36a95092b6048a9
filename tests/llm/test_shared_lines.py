"""Lines that many texts of a host share, on made-up documents."""

from barlake.llm import line_quality

SCHEMA = "doc_id long, text string, source string"


def own(i, n):
    return " ".join(f"own{i}x{j}" for j in range(n))


def judged(spark, rows):
    return {r["doc_id"]: r for r in line_quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_shared_lines_leave_the_text(spark):
    rows = [(i, f"{own(i, 60)}\n  Home  about US \n\nend{i}", "h") for i in range(40)]
    got = judged(spark, [*rows, (99, "home about us", "other"), (100, None, "h")])
    assert all(got[i]["text"] == f"{own(i, 60)}\n\nend{i}" and got[i]["shared_line_words"] == 3 and got[i]["kept"] for i in range(40))
    assert got[99]["text"] == "home about us" and got[100]["text"] is None


def test_limit_follows_the_host_and_copies_count_once(spark):
    line = own("line", 80)
    copies = [(i, line, "copies") for i in range(150)]
    large = [(1000 + i, f"{line}\n{own(i, 9)}" if i < 120 else own(i, 60), "large") for i in range(3000)]
    small = [(5000 + i, f"{line}\n{own(i, 9)}" if i < 20 else own(i, 60), "small") for i in range(100)]
    got = judged(spark, copies + large + small)
    assert all(got[i]["kept"] for i, _, _ in copies + large)
    assert not any(got[i]["kept"] for i, _, _ in small[:20])


def test_words_of_a_shared_line_are_counted_as_those_of_the_text(spark):
    line = "\u00a0".join(f"menu{i}" for i in range(40))
    rows = [(i, f"{own(i, 60)}\n{line}", "h") for i in range(40)]
    got = judged(spark, rows)
    assert all(r["n_words"] == 61 and r["shared_line_words"] == 1 and r["kept"] for r in got.values())
