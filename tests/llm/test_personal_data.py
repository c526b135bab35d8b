"""All addresses, numbers and credentials in these texts are made up for the tests."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewright.llm.personal_data import fit_secrets, fixed_spans, personal_data, redact

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    digits = lambda found: re.sub("[^0-9]", "", found[0])
    return sorted(
        [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        + [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        + [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
        + [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+", "1", "255", "4111111111111111", "é", "(", ")",
                                 "10.0.0.1", "0", "+1 555", "x@y.zz"]), max_size=25))
def test_fixed_spans_equal_plain_patterns(parts):
    assert fixed_spans("".join(parts)) == expected("".join(parts))


def test_credentials_are_found_and_hidden(documents):
    key = "3f9a1c7e5b2d8f6041a7c9e3b5d2f8a6"
    rows = [(i, f'so token = "{key[i % 30:]}{key[:i % 30]}" ends') for i in range(40)]
    rows += [(50, "Ask jo@mail.example.org or +1 (555) 010-9999."), (51, None), (52, ""), (53, "chapter/section-2/of-the-book"),
             (54, "plain words " * 20_000)]
    table = documents(rows)
    weights = fit_secrets(table)
    got = {r.doc_id: r for r in table.select("doc_id", personal_data(F.col("text"), weights).alias("found"),
                                             redact(F.col("text"), weights).alias("clean")).collect()}
    assert all([s.kind for s in got[i].found] == ["secret"] and key[:8] not in got[i].clean for i in range(40))
    assert got[50].clean == "Ask [EMAIL] or [PHONE]."
    assert (got[51].found, got[51].clean, got[52].clean) == ([], None, "")
    assert got[53].found == [] and got[54].clean == rows[-1][1]


def test_without_candidates_nothing_is_a_credential(documents):
    weights = fit_secrets(documents([(1, "none here")]))
    text = F.lit('token = "3f9a1c7e5b2d8f6041a7"')
    assert documents([(1, "")]).select(personal_data(text, weights).alias("found")).first().found == []
