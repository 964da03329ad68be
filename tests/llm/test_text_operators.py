"""Language, line quality, near copies, personal data and page text."""

import random

import numpy as np
from pyspark.sql import functions as F

from seriesmart.llm import disclosure, language, line_quality, page_text, simhash_groups


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


def test_common_lines_go_and_documents_made_of_them_are_rejected(make_docs):
    menu = [words(f"menu{i}", 20) for i in range(3)]
    texts = [f"{words(i, 100)}\n{menu[i % 3].upper()} " for i in range(240)]
    texts += ["\n".join([*menu, words(1000 + i, 5)]) for i in range(30)]
    texts += [words("copy", 90)] * 40 + [words("copy", 89) + f"\n{i}" for i in range(40)]
    docs = make_docs(texts)
    kept = {r.doc_id: r for r in line_quality.line_quality(docs).collect()}
    assert all(kept[i].kept and kept[i].removed_words == 20 for i in range(240))
    assert not any(kept[i].kept for i in range(240, 270))
    assert all(kept[i].kept for i in range(270, 350))  # copies are left to deduplication
    clean = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    assert clean[3] == words(3, 100) and clean[270] == texts[270] and 240 not in clean


def test_lines_are_common_by_different_documents_whatever_else_repeats(make_docs):
    menu = [words(f"part{i}", 30) for i in range(4)]
    texts = ["\n".join([*menu, words(i, 80)]) for i in range(300)]  # most words stand on common lines
    notice = words("notice", 12)
    texts += [f"{notice}\n{words(1000 + i, 90)}" for i in range(50)] + [f"{notice}\n{words('copied', 90)}"] * 100
    page = [words(f"page{i}", 30).split() for i in range(6)]
    for i in range(300):  # near copies, one word changed somewhere
        own = [list(line) for line in page]
        own[i % 6][i // 6 % 30] = f"new{i}"
        texts.append("\n".join(map(" ".join, own)))
    got = {r.doc_id: r for r in line_quality.line_quality(make_docs(texts)).collect()}
    assert all(got[i].removed_words == 120 and not got[i].kept for i in range(300))
    assert all(got[i].removed_words == 12 and got[i].kept for i in range(300, 450))
    assert all(got[i].removed_words == 0 and got[i].kept for i in range(450, 750))


def test_word_statistics_equal_a_plain_count(make_docs, odd_texts):
    texts = [*odd_texts, "a b c a b c d\nline\nline\n\n\n#$ x", "a a a a"]
    for row in line_quality.line_quality(make_docs(texts)).collect():
        text = texts[row.doc_id] or ""
        own = text.encode().split()
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(own) < 100 else set(range(len(own)))
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(own), sum(len(w.decode()) for w in own), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated) * (len(own) > 2))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_languages_are_told_apart_on_unseen_texts(spark, make_docs, odd_texts):
    # two made-up languages with endings of their own
    rng = random.Random(1)
    speak = lambda ends, n: " ".join("".join(rng.choices("bdglmnrt", k=3)) + rng.choice(ends) for _ in range(n))
    ends = {"aa": ["ol", "ik"], "bb": ["une", "ax"]}
    docs = spark.createDataFrame([(i, speak(ends[k], 80), k) for i in range(60) for k in ends], "doc_id int, text string, lang string")
    model = language.fit_word_chain(language.sample_windows(docs))
    texts = [*odd_texts, speak(ends["aa"], 700), speak(ends["bb"], 40), speak(ends["aa"], 30) + " " + speak(ends["bb"], 90)]
    label = lambda docs: docs.select("doc_id", language.language_of(model).alias("found")).select("doc_id", "found.*")
    got = {r.doc_id: r for r in label(make_docs(texts)).collect()}
    n = len(odd_texts)
    assert [got[n + i].lang_pred for i in range(3)] == ["aa", "bb", "bb"]
    assert abs(got[n + 2].score - 0.75) < 0.1
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in range(3))
    assert label(make_docs([])).count() == 0
    kept = language.in_known_language(make_docs(texts).withColumn("lang_pred", F.lit(1)), model)
    assert kept.columns[-1] == "lang_pred" and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.lang_pred != "und" and r.score >= 0.4}


def test_long_texts_are_read_as_one_chain():
    rng = np.random.default_rng(0)
    sizes = np.array([700, 1, 0, 256, 289, 2000])
    scores, moves = rng.standard_normal((sizes.sum(), 3)), np.eye(3) * 2
    whole, _ = language._marginals(scores, sizes, moves)
    at, lengths, own = language._chains(sizes)
    cut, _ = language._marginals(scores[at], lengths, moves)
    assert np.abs(cut[own] - whole).max() < 1e-4


def test_near_fingerprints_equal_brute_force(spark, make_docs, odd_texts):
    base = words("base", 400).split()
    texts = [*odd_texts, *(" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 8)), *(words(i, 30) for i in range(40))]
    rows = simhash_groups.near_copy_groups(make_docs(texts)).collect()
    prints = {r.doc_id: simhash_groups.fingerprint(texts[r.doc_id]) for r in rows}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows) and len(rows) == len(texts)
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash_groups.first_of_groups(make_docs(texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [words(i, 60) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3]), (2, texts[4]), (3, texts[5])]
    kept = simhash_groups.first_of_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 25.0)
    np.fill_diagonal(both, 50.0)
    for count in (10**2, 10**7, 10**10):
        parts = simhash_groups.choose_thresholds(both * count / 100, count, 4)
        assert sum(t + 1 for _, t in parts) == 5
        assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)


def test_personal_data_and_revealing_names(make_docs, odd_texts):
    # invented person and numbers
    mail = "k.k@post.example.com"
    texts = [*odd_texts, "call +1 (386) 555-3733 or 4111 1111 1111 1111 at 1.2.3.256 and 10.0.0.1"]
    texts += [f"{words(i, 4)} Kowalsky {words(i + 50, 3)} {mail} {words(i + 99, 4)}" for i in range(6)] + [words(i, 30) for i in range(200, 400)]
    n = len(odd_texts)
    spans = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans or []] for r in disclosure.span_lists(make_docs(texts)).collect()}
    place = lambda kind, value: (kind, texts[n].index(value), texts[n].index(value) + len(value))
    assert spans[n] == [place("ip", "10.0.0.1"), place("card", "4111 1111 1111 1111"), place("phone", "+1 (386) 555-3733")]
    assert [k for k, _, _ in spans[n + 1]] == ["email", "term"] and not any(spans[i] for i in range(n))
    clean = {r.doc_id: r.text for r in disclosure.without_personal_data(make_docs(texts)).collect()}
    assert clean[n] == "call [PHONE] or [CARD] at 1.2.3.256 and [IP]"
    assert "Kowalsky" not in clean[n + 2] and "[EMAIL]" in clean[n + 2]
    assert [clean[i] for i in range(n)] == odd_texts


def test_a_name_far_from_a_rare_address_is_found(make_docs):
    # invented names and addresses
    texts = [f"Nowicka {words(i, 60)} write to b.n@post.example.com" for i in range(2)]
    texts += [f"Zielinski {words('copied', 60)} write to z@post.example.com"] * 5
    texts += [f"write to {words(i, 60)}" for i in range(100, 300)]
    clean = {r.doc_id: r.text for r in disclosure.without_personal_data(make_docs(texts)).collect()}
    assert [clean[i] for i in range(2)] == [f"[TERM] {words(i, 60)} write to [EMAIL]" for i in range(2)]
    assert clean[2] == f"Zielinski {words('copied', 60)} write to [EMAIL]"  # one text tells nothing about its words


def test_text_after_an_icon_is_read():
    for icon in ('<svg class="i"/>', "<svg><g/><path d='M0'/></svg>", "<svg><svg/>unseen</svg>"):
        assert [b.text for b in page_text.page_blocks(f"<p>a {icon} rest</p><p>next</p>")] == ["a", "rest", "next"]


def test_words_tell_a_notice_in_plain_markup(spark):
    rng = random.Random(5)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=2)) for _ in range(n)).capitalize() + "."  # made-up words
    page = lambda i, part: f"<body><article>{''.join(f'<p>{say("abcd", 40)}</p>' for _ in range(5))}</article>{part}</body>"
    rows = [(i, "u", page(i, f"<div class=cookie-notice><p>{say('wxyz', 40)}</p></div>")) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    model = page_text.fit_labeller(*page_text.sample_texts(pages))
    story, notice = [say("abcd", 40) for _ in range(6)], say("wxyz", 40)
    plain = "<body><div>" + "".join(f"<p>{text}</p>" for text in [*story[:3], notice, *story[3:]]) + "</div></body>"
    assert page_text.main_blocks(model, [page_text.page_blocks(plain)]) == [story]


def test_long_and_repetitive_articles_stay_whole(monkeypatch):
    story = [words(i, 40).capitalize() + "." for i in range(30)]
    model = page_text.fit_labeller(story)
    menu = "<nav><ul>" + "<li><a href=/>Home</a></li>" * 5 + "</ul></nav>"
    page = lambda parts: page_text.page_blocks(f"<body>{menu}<article>{''.join(f'<p>{x}</p>' for x in parts)}</article><footer>(c)</footer></body>")
    articles = [story * 40, story[:1] * 300, [(words(1, 1) + " ") * 60] * 4, story[:1]]
    pages = [page(parts) for parts in articles]
    assert page_text.main_blocks(model, pages) == [[x.strip() for x in parts] for parts in articles]
    whole = page_text.page_chances(model, pages)
    monkeypatch.setattr(page_text, "PIECE", 7)
    for one, other in zip(whole, page_text.page_chances(model, pages), strict=True):
        assert np.allclose(one, other, atol=1e-5)


def test_main_text_of_a_page(spark):
    story = [words(i, 40).capitalize() + "." for i in range(4)]
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>"
        f"<div class='cookie-notice'><p>We use cookies.</p></div><article><h1>Title &amp; more</h1><p>{story[0]}<br><p>{story[1]}\n"
        f"<b>bold</b></p><p>{story[2]}</p></article><section class=comments><div class=comment><p>{story[3]}</p></div></section><footer>(c)</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id int, url string, html string")
    got = {r.page_id: r for r in page_text.main_texts(pages, page_text.fit_labeller(story)).collect()}
    assert got[1].text.split("\n\n") == ["Title & more", story[0], story[1] + " bold", story[2]]
    assert got[2].text == got[3].text == "" and got[1].n_chars == len(got[1].text)
