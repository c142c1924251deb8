"""Names of persons in plain sentences.  All names and sentences are made up for the tests."""

from __future__ import annotations

import random

from skyledger.llm import surrogates

FIRST = "Liam Olivia Noah Ximena Mateo Aisha Kofi Yuki Priya Sven Ingrid Tomasz Zofia Rahul Chloé Étienne Björn Nkechi Dmitri Leila".split()
LAST = "Okafor Lindqvist Brown O'Brien Kowalski Ferrari Nakamura Müller Haddad Smith-Jones".split()
SENTENCES = (
    "Yesterday {} wrote to the council about the brown fence.",
    "{} sold the house and moved away.",
    "The letter was signed by {}, who never answered.",
    "Am Abend traf {} die Nachbarn in der Stadt.",
    "Hier, {} a vendu la maison de son père.",
)
PLAIN = (
    "The United Nations met in San Francisco on Monday, and the Eiffel Tower was closed.",
    "Das Ende kam am Anfang der Woche, und Ende Januar fiel der Schnee. Die Stadt und das Land schliefen.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Meeting on 2024-01-15 10:30 with Mr. President in New York.",
)


def test_most_names_in_plain_sentences_are_replaced(spark):
    names = [f"{first} {last}" for first in FIRST for last in LAST]
    texts = [SENTENCES[k % len(SENTENCES)].format(name) for k, name in enumerate(names)]
    docs = spark.createDataFrame([*enumerate([*texts, *PLAIN, "", None])], "doc_id int, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "a key for this test").collect()}
    gone = [not any(part in found[k].text for part in name.split(" ")) for k, name in enumerate(names)]
    assert sum(gone) >= 0.9 * len(names) == 180
    assert [found[len(names) + k].text for k in range(len(PLAIN))] == list(PLAIN)


def test_later_mentions_keep_the_surrogate_of_the_name():
    text = "The report is by Kofi Mensah. Mensah wrote it alone; the rain fell on Mensah's garden."
    changed, n_replaced = surrogates.replace_values(text, b"k", frozenset("the report is by wrote it alone rain fell on garden".split()))
    name = changed.split(".")[0].split(" ")[-1]
    assert n_replaced == 3 and "Mensah" not in changed and changed.count(name) == 3


def test_common_words_are_counted_over_the_corpus(spark):
    docs = spark.createDataFrame([("Rain fell. The Tower",), ("a tower, rain",), (None,), ("",)], "text string")
    assert surrogates.common_words(docs) == {"fell", "a", "tower", "rain"}
    assert surrogates.common_words(docs.limit(0)) == frozenset()


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, n_replaced string")
    assert surrogates.replace_personal_data(docs, "k").collect() == []


def test_patterns_left_out_for_a_text_would_find_nothing_in_it():
    """Each text is put together from made-up values and signs."""
    signs = ["Mr. ", "Dr. Anna ", "EMMA", "Иван ", "a@b.co", "@", "::1", "2001:db8::1", "1:2:3:4:5:6:7:8", ":", "10.0.0.7", "(212) 555-0101", "2024-01-15 10:30", "٣٤٥٦٧٨٩٠١٢", " ", ".", "word", "7"]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(1, 6)))
        found, every = ([(m.span(), m.lastgroup) for m in pattern.finditer(text)] for pattern in (surrogates._values_for(text), surrogates._values()))
        assert found == every
