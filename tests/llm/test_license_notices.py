"""License notices against a comparison of every block with every template."""

import random
import re

from learnlytics.llm.license_notices import NOTICES, Notice, find_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG_NOTICE = next(n for n in NOTICES if n.label == "bsd").text


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_notices(text, notices):
    words, found = words_of(text), []
    for notice in notices:
        template = words_of(notice.text)
        size = len(template)
        if notice.phrase:
            found += [(notice.label, True, k, k + size, 1.0) for k in range(len(words)) if words[k:k + size] == template]
            continue
        for start in range(0, len(words), size):
            block = words[start:start + 2 * size]
            share = len(set(template) & set(block)) / len(set(template))
            if share >= notice.least - 1e-9:
                found.append((notice.label, False, start, start + len(block), share))
    return len(words), sorted(found)


def test_notices_equal_a_plain_comparison(spark):
    rng = random.Random(3)
    own = (*NOTICES, Notice("twice", "a b a b c", 0.6), Notice("letters", "a b", 1, phrase=True))
    pool = [*"abcdxyz", *words_of(" ".join(n.text for n in NOTICES))]
    texts = [None, "", " .,", "A B", "Licensed under CC BY-NC 4.0.", "all rights\nRESERVED. All Rights Reserved", "İK all rights reservéd", LONG_NOTICE.upper(),
             "x " * 70 + LONG_NOTICE.replace("forms", "shapes") + " y" * 50, "word " * 250_000 + "cc by " + "tail " * 20]
    texts += [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(300)]
    rows = [(k, text, "x", 5) for k, text in enumerate(texts)] + [(None, "cc by", "x", 5), (3, "A B", "x", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, notices string, order long").repartition(4)
    found = find_notices(documents, own).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_words, sorted(map(tuple, row.notices))) == plain_notices(row.text, own) and row.order == 5
    by_id = {row.doc_id: {n.label for n in row.notices} for row in found}
    assert by_id[4] == {"cc-by", "cc-by-nc"} and by_id[7] == by_id[8] == {"bsd"} and by_id[9] == {"cc-by"}
    assert find_notices(documents.limit(0), own).count() == 0
