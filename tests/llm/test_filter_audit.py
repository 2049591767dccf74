import random
from itertools import permutations

from pyspark.sql import functions as F

from panelcast.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, earlier):
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": text in earlier}


def plain_audit(rows, labels):
    """Run the filters one by one in each order."""
    quality, toxic = {r[0]: r[1] for r in labels}, {r[0]: r[2] for r in labels}
    seen, judged = set(), []
    for doc_id, text, lang in sorted(rows):
        judged.append((doc_id, lang or "", failures(text or "", seen)))
        seen.add(text or "")
    table = {}
    for part in {j[1] for j in judged}:
        own = [j for j in judged if j[1] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if j[2][letter]]
                kept = [j for j in left if not j[2][letter]]
                table[part, "".join(order), step] = (
                    len(kept), len(gone), sum(j[2][letter] for j in own) - len(gone),
                    sum(j[2][letter] and sum(j[2].values()) == 1 for j in own),
                    sum(quality.get(j[0]) == 1 for j in gone), sum(toxic.get(j[0]) == 1 for j in gone))
                left = kept
    removed = {}
    for (part, order, step), counts in table.items():
        removed[part, order[step - 1]] = removed.get((part, order[step - 1]), 0) + counts[1]
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in table.items()}


def test_every_order_matches_running_the_filters(spark):
    rng = random.Random(5)
    words = ["plain", "Words", "AND", "50%", "a|b", "é", "日本"] + [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices(words[rng.choice([0, 7]):], k=rng.choice([0, 3, 199, 200, 260, 400]))) for _ in range(60)]
    texts += [None, "", "\n\t", "A" * 3 + "b" * 97, "A" * 4 + "b" * 96]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], DOCUMENTS)
    found = filter_audit.audit(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "same", "en", 0), (1, "same", "en", 0), (None, "same", "en", 0), (None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS)
    first = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' AND step = 1 AND part = 'en'").first()
    assert (first["kept"], first["removed"]) == (1, 2)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    assert filter_audit.audit(docs, labels.limit(0)).agg(F.sum("good_lost")).first()[0] == 0
