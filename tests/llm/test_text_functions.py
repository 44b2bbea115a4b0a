"""Functions of the corpus operators on single texts, pages and archives."""

from __future__ import annotations

import io
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewait.llm import chat_format, packing, quality_classifier, quality_rules, shingles
from casewait.llm.html_text import main_text
from casewait.llm.page_blocks import content_blocks

# Odd texts made up for the tests.
TEXTS = [None, "", " \n\t", "word", "a b", "a b c a b c a b", "x y z", "l\n\nl\nl \nm", "É é $$ <b>", "to " * 4000]


@pytest.mark.parametrize("text", TEXTS)
def test_text_counts_match_a_plain_count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.text_counts(text) == expected


def test_classifier_learns_to_tell_texts_apart():
    rng = random.Random(3)

    def made(good):
        words = ["".join(rng.choices("aeiourst", k=5)) for _ in range(60)]
        return " ".join(words if good else [w.upper() + "!!" for w in words])

    def example(text, label):
        found = np.bincount(np.concatenate(list(quality_classifier.text_buckets(text, 12))), minlength=1 << 12)
        return np.flatnonzero(found), found[found > 0], label

    plan = quality_classifier.TrainingPlan(bucket_bits=12, steps=2000)
    model = quality_classifier.fit([example(made(i % 2), i % 2) for i in range(100)], plan)
    held_out = [(model.probability(made(i % 2)) >= 0.7) == bool(i % 2) for i in range(40)]
    assert sum(held_out) >= 39
    assert 0 < model.probability(None) < 1


@pytest.mark.parametrize("words", [2, 5])
def test_shingle_sets_have_the_sizes_of_plain_sets(words):
    for text in TEXTS:
        own = (text or "").encode().lower().split()
        n = min(words, len(own))
        assert len(shingles.shingle_set(text, words)) == len({tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else [])


def test_short_cut_gives_the_tokenizer_s_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    whole = Tokenizer.from_file(path)
    for text in [*TEXTS, "it's 12 a,b..c\tx", "日本 é", "a\x1eb", "c@d.com +1 (743) 555-3824", "a|> <| b"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_plan_places_every_piece_once():
    rng = random.Random(5)
    lengths = [rng.choice([1, 2, 3, 5, 7, 20]) for _ in range(500)]
    counts = Counter(lengths)
    plan = packing.plan_packing(dict(counts), 20)
    length = np.repeat(list(counts), list(counts.values()))
    number = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = plan.place(length, number)
    taken = {(s, p) for s, o, n in zip(sequence, offset, length) for p in range(o, o + n)}
    assert len(taken) == sum(lengths) and max(p for _, p in taken) < 20
    assert len(set(sequence.tolist())) == plan.sequences == -(-sum(lengths) // 20)


def test_main_text_leaves_out_everything_around_the_article():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article><h1>Title &amp; more
      </h1><script>var t="</p>";</script><p><b>One&nbsp;  two<br>three<p>four</p><form><p>mail</form>
      <div class="comments"><p>Nice!</div></article><div class="cookie-notice">Accept</div><footer>end</footer>"""
    assert main_text(page, []) == "Title & more\n\nOne two three\n\nfour"
    assert main_text(None, []) == main_text("", ["article"]) == ""


def test_names_that_hold_most_of_the_text_do_not_hide_it():
    # Made-up pages in the style of a blog host, a page builder and a theme.
    post = "<h1>Title</h1><p>The first paragraph of the post.</p><p>And its second one.</p>"
    text = "Title\n\nThe first paragraph of the post.\n\nAnd its second one."
    blog = f"<div class='widget Blog'><div class=post>{post}</div></div><div class=sidebar><div class=widget>Me</div></div>"
    built = "".join(
        f"<div class='elementor-widget elementor-widget-{kind}'>{part}</div>"
        for kind, part in zip(("heading", "text", "text", "share-buttons"), [*post.replace("><", ">|<").split("|"), "Share this"])
    )
    themed = f"<div class=has-sidebar><article class='post category-social'>{post}<div class=social>Follow us</div></article></div>"
    for page in (blog, built, themed):
        assert "\n\n".join(b.text for b in content_blocks(page)) == text
    replies = "<div class=comments><article class=comment-body><p>" + "A long reply. " * 50 + "</p></article></div>"
    assert [b.text for b in content_blocks(f"<article><p>Short.</p>{replies}</article><div class=ad>Buy more</div>")] == ["Short."]
    assert not list(content_blocks("<article></article><div class=ad>Buy more of this</div>"))


def test_main_text_is_the_whole_article():
    # Made-up pages whose best container is only a part of the article.
    body = "".join(f"<p>Paragraph {i} of the body, with a few more words.</p>" for i in range(9))
    inner = f"<h1>Title</h1><p>Lead</p><div class=body>{body}</div>"
    around = "<div><a href=/>Home</a></div>{}<div>Call us</div><p>&copy; Example</p>"
    for article in (f"<article>{inner}</article>", f"<main>{inner}</main>", f"<div class=post>{inner}</div>", f"<div>{inner}</div>"):
        for paths in ([], ["article>div.body", "main>div.body", "div.post>div.body", "div>div.body"]):
            assert main_text(around.format(article), paths).split("\n\n")[:2] == ["Title", "Lead"]
            assert len(main_text(around.format(article), paths).split("\n\n")) == 11
    sections = f"<div id=all><section class=a><p>Short section</p></section><section class=b>{body}</section></div>"
    assert main_text(around.format(sections), ["div>section.b"]).startswith("Short section\n\nParagraph 0")


def test_escaped_text_holds_no_control_string_and_reads_back():
    rng = random.Random(7)
    pieces = [*chat_format.CONTROL, "\\", "<", "|", ">", "a", "\n"]
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=8))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(c in escaped for c in chat_format.CONTROL)


def test_visitor_numbers_attachments_in_order():
    rest = {"text": None, "width": 56, "height": 30, "seconds": 4.0, "pages": None}
    visitor = chat_format.PartVisitor()
    flat = [visitor.visit({"type": kind, "reference": kind[0], **rest}) for kind in ("image", "audio", "document", "map")]
    assert flat == ["<|image:0|>", "<|audio:1|>", "<|document:2|>", "<|map:3|>"]
    assert [a["tokens"] for a in visitor.attachments] == [4, 50, 0, 0]


def test_texts_of_one_turn_form_no_control_string_together():
    image = {"type": "image", "text": None, "reference": "r", "width": 1, "height": 1}
    texts = [{"type": kind, "text": text} for kind, text in (("text", "</"), (None, None), ("", "s>"), ("text", "<"))]
    flat = chat_format.PartVisitor().flatten([*texts, None, image, {"type": "text", "text": "|end|>"}])
    assert "</s>" not in flat and chat_format.unescape(flat) == "</s><<|image:0|>|end|>"
    assert flat.endswith("<|image:0|>|end|\\>") and chat_format.PartVisitor().flatten(None) == ""


def test_parity_maps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size, changed in [(1, 1), (50, 4), (400, 60), (3000, 900)]:
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        other = np.unique(np.append(one[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)))
        maps = np.array([shingles.parity(one), shingles.parity(other)]).view(np.uint8)
        places = np.unpackbits(maps[0] ^ maps[1]).sum()
        assert places <= len(np.setxor1d(one, other))
        assert shingles.parity(one) == shingles.parity(one[::-1])
