import random
import re
from collections import Counter, defaultdict

from tablefit.llm.quality import QualityRules, clean_documents
from tablefit.llm.queries import quality_verdicts
from tablefit.operators import lookup
from tests.llm.samples import documents, random_text, read_stored_rows, split_words


def normal(line):
    return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def reference_verdicts(rows):
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(normalized_text := " ".join(split_words(text)))
        for line in (text or "").split("\n"):
            texts_by_host_line[host, normal(line)].add(normalized_text)
    for doc_id, text, host in rows:
        boilerplate_threshold = max(5, 0.005 * len(texts_by_host[host]))
        lines = filter(None, map(normal, (text or "").split("\n")))
        removed_lengths = [
            len(line)
            for line in lines
            if len(texts_by_host_line[host, line]) > boilerplate_threshold
        ]
        n_words, *_, failed = metrics = reference_quality_metrics(text or "")
        is_kept = (
            not failed
            and n_words - sum(removed_lengths) >= 20
            and 2 * sum(removed_lengths) <= n_words
        )
        yield doc_id, *metrics, is_kept, len(removed_lengths), sum(removed_lengths)


def test_verdicts_match_reference(spark, corpus_dir):
    actual = sorted(quality_verdicts(spark, corpus_dir).collect())
    assert actual == sorted(reference_verdicts(read_stored_rows(corpus_dir)))


def test_removes_host_boilerplate_without_affecting_duplicates_or_other_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    rng = random.Random(11)
    notice = random_text(rng, 30)
    duplicate_text = random_text(rng, 40)
    bodies = [random_text(rng, 40) for _ in range(10)]
    rows = [
        (i, f"Page {i}  OF 10\n{body}\n\n{notice}", None)
        for i, body in enumerate(bodies)
    ]
    unchanged = [
        (20, f"{bodies[0]}\n{notice}", "other"),
        *((30 + i, duplicate_text, None) for i in range(20)),
    ]
    rejected = [
        (60, f"{notice}\n{random_text(rng, 25)}", None),
        (61, f"page 1 of 2\n{random_text(rng, 19)}", None),
    ]
    docs_df = documents(spark, rows + rows[:1] + unchanged + rejected)
    cleaned_df = clean_documents(docs_df)
    stripped = [(i, f"{body}\n", None) for i, body in enumerate(bodies)]
    assert cleaned_df.columns == docs_df.columns
    assert (
        sorted(row[:3] for row in cleaned_df.collect())
        == stripped[:1] + stripped + unchanged
    )


def test_keeps_repeated_line_within_max_line_share(spark):
    rng = random.Random(12)
    rows = [
        (i, random_text(rng, 30) + "\nsee also" * (i < 10), "host") for i in range(100)
    ]
    cleaned_df = clean_documents(
        documents(spark, rows), QualityRules(max_line_share=0.1)
    )
    assert sorted(row[:3] for row in cleaned_df.collect()) == rows


def test_removes_only_boilerplate_from_document_with_many_lines(spark):
    rng = random.Random(13)
    lines = [random_text(rng, 4) for _ in range(100_000)]
    paginated_text = "\n".join(f"page {i}\n{line}" for i, line in enumerate(lines))
    rows = [
        (0, paginated_text, "host"),
        *((i, f"page 1\n{random_text(rng, 30)}", "host") for i in range(1, 9)),
    ]
    assert clean_documents(documents(spark, rows)).filter(
        "doc_id = 0"
    ).first().text == "\n".join(lines)
