"""Page text, credentials and personal data.  All pages, credentials and people are made up for the tests."""

import re
import time

from pqrforge.llm import html_text, private, secrets

ARTICLE = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="x1">Read our {kind} letters every week, dear reader</div>
<main><h1>Head {n}</h1><p>First &amp; <b>bo</b>ld {n}<p>Shared   line<ul><li>a<li>b</ul><div class="user-comments">no</div></main>
<aside>more</aside><script>if (a < b) {{ "</p>" }}</script><footer>&copy; all</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "z") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, text string")


def test_articles_without_furniture(spark):
    rows = [("http://h.example/%d" % n, ARTICLE.format(n=n, kind="new")) for n in range(8)] + [(None, None), ("x", ""), ("x", "plain &lt;")]
    found = {r.page_id: r.text for r in html_text.extract_text(pages(spark, rows)).collect()}
    assert found == {**{n: f"Head {n}\nFirst & bold {n}\nShared line\na\nb" for n in range(8)}, 8: "", 9: "", 10: "plain <"}


def test_what_a_host_repeats_is_deleted_without_any_name_for_it(spark):
    page = '<body><div class="q7">Our letters, weekly</div><div><p>Story {n} is long enough to be the main part of this page</p></div></body>'
    rows = [("http://h.example/a", page.format(n=n)) for n in range(6)] + [("http://other.example/", page.format(n=9))]
    found = {r.page_id: r.text for r in html_text.extract_text(pages(spark, rows)).collect()}
    assert all("letters" not in found[n] and f"Story {n}" in found[n] for n in range(6))
    assert "letters" in found[6]  # a single page shows no template


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div><p>One story</p></div><div><p>that many pages copy word for word</p></div></body>"
    found = html_text.extract_text(pages(spark, [("http://h.example/", page)] * 9)).collect()
    assert [r.text for r in found] == ["One story\nthat many pages copy word for word"] * 9


def test_names_of_furniture_do_not_delete_the_page(spark):
    story = "<p>The story of this page is told here</p>"
    bodies = [f"<div class='layout has-sidebar'><article>{story}</article><div class='sidebar'>more</div></div>",
              f"<form action=/x><nav>a long list of links to all the other pages of this site</nav><div>{story}</div></form>",
              f"<article>{story}<h2 id='related-work'>Others</h2><section id='search-methods'>How</section><div class=share>no</div></article>",
              f"<main>{story}</main><aside><article>Teaser</article></aside>"]
    found = {r.page_id: r.text for r in html_text.extract_text(pages(spark, [("http://h.example/", b) for b in bodies])).collect()}
    story = "The story of this page is told here"
    assert found == {0: story, 1: story, 2: f"{story}\nOthers\nHow", 3: story}


def test_ordinary_content_of_a_large_host_stays(spark):
    page = ("<body><div class=q7>Our letters, weekly</div><h2>{head}</h2><p>Story {n} is long enough to be the main part of this page</p>"
            "<ul><li>{item}</li><li>{n} eggs</li></ul><div>{line}</div></body>")
    rows = [("http://h.example/", page.format(n=n, head="Introduction" if n % 2 else f"Part {n}", item="Salt" if n % 3 else f"Herb {n}",
                                              line="Serve warm" if n % 10 == 0 else f"Serve {n}")) for n in range(60)]
    found = {r.page_id: r.text.split("\n") for r in html_text.extract_text(pages(spark, rows)).collect()}
    assert found[1] == ["Introduction", "Story 1 is long enough to be the main part of this page", "Salt", "1 eggs", "Serve 1"]
    assert found[10][-1] == "Serve warm" and all(len(lines) == 5 for lines in found.values())


HEX = "0123456789abcdef" * 3
TEXTS = [None, "", f'é Token = "{HEX}" and api_key: short', "AKIA" + "Z" * 12 + " AKIASHORT", "token=secret:abcdefghij token=12345678",
         "PASSWORD:\t12345678 password: 12345678", "ghp_" + "a1" * 20, "https://me:hidden@host.example/", HEX + "\n" + HEX]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_chars long")


def plain_spans(text):
    """The spans of the rules by Python's own expressions."""
    out = []
    for rank, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.min_length:
                out.append((m.start(), rank, rule.kind, m.end()))
    return sorted(out)


def test_the_index_loses_no_credential(spark):
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs(spark, TEXTS)).collect()}
    assert rows == {i: plain_spans(t) for i, t in enumerate(TEXTS)}
    assert sum(map(len, rows.values())) == 10


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{32,}") == set()
    assert secrets.trigram_query("(abcd|xyz)[0-9]+") == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}
    assert secrets.trigram_query("ab_?cd") == {frozenset({"ab_", "b_c", "_cd"}), frozenset({"abc", "bcd"})}


def test_redaction_leaves_everything_else(spark):
    rows = {r.doc_id: r for r in secrets.redact(docs(spark, TEXTS)).collect()}
    assert rows[2].text == 'é [removed]" and api_key: short' and rows[2].n_chars == len(rows[2].text)
    assert rows[8].text == "[removed]\n[removed]" and rows[0].text is None and rows[2].spans == "a"


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, "Write to ann@mail.example.com"), (None, "AKIA" + "Z" * 12), (1, "AKIA" + "Y" * 12), (1, "Ask bo@mail.example.com"), (1, "no")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_replaced for r in private.replace_private(table, "k").collect()) == [0, 0, 0, 1, 1]
    assert sorted(len(r.spans) for r in secrets.secret_spans(table).collect()) == [0, 0, 0, 1, 1]
    assert sorted(r.text for r in secrets.redact(table).collect()) == sorted(["[removed]"] * 2 + [t for _, t in rows if "AKIA" not in t])


PEOPLE = [None, "", "Write to Ann.Lee7@mail.example.com or ann.lee7@mail.example.com.", "Call +1 (017) 555-7713 or (017) 555-7713 now",
          "Mr. John Smith met Mrs. Jane Smith; Mr John Smith left", "Г-жа Анна Петрова и Господин Иванов", "From 10.1.2.3, card 4952935900253052",
          "version 1.2.3 of 2024", "Call (017) 555-7713"]


def test_surrogates_keep_format_and_identity(spark):
    rows = {r.doc_id: r for r in private.replace_private(docs(spark, PEOPLE), "key").collect()}
    assert [rows[i].n_replaced for i in range(len(PEOPLE))] == [0, 0, 2, 2, 3, 2, 2, 0, 1]
    a, b = re.findall(r"\S+@\S+\.com", rows[2].text)
    assert a.lower() == b and a != b and re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@.*", a) and "ann.lee7" != b[:8]
    phones = re.findall(r"\(\d{3}\) \d{3}-\d{4}", rows[3].text + rows[8].text)
    assert len(phones) == 3 and len(set(phones)) == 1 and "555-7713" not in phones[0] and "+1 (" in rows[3].text
    john, jane, again = re.findall(r"Mrs?\.? (\w+ \w+)", rows[4].text)
    assert john == again != jane and john.split()[0] in private.GIVEN["latin", "m"] and jane.split()[0] in private.GIVEN["latin", "f"]
    assert re.fullmatch(r"Г-жа [А-Яа-я]+ [А-Яа-я]+ и Господин [А-Яа-я]+", rows[5].text) and "Петрова" not in rows[5].text
    assert re.fullmatch(r"From \d+\.\d+\.\d+\.\d+, card \d{16}", rows[6].text) and rows[7].text == PEOPLE[7]


def test_phone_numbers_of_many_countries(spark):
    numbers = ["+33 6 12 34 56 78", "+49 30 12345678", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+4930123456", "+7 912 345-67-89",
               "06 12 34 56 78", "030 12345678", "0171/1234567", "612 345 678", "020 7946 0958", "8 (912) 345-67-89", "(017) 555-7713"]
    found = {r.doc_id: r for r in private.replace_private(docs(spark, [f"Call {n}, please" for n in numbers]), "k").collect()}
    for i, number in enumerate(numbers):
        new = found[i].text.removeprefix("Call ").removesuffix(", please")
        assert found[i].n_replaced == 1 and new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number), number
        assert not number.startswith("+") or new[:2] == number[:2]
    plain = ["In 2024 we sold 700 000 000 of 1,234,567", "on 2024-01-02 at 10 20 30", "+5 to 10"]
    assert [r.n_replaced for r in private.replace_private(docs(spark, plain), "k").collect()] == [0, 0, 0]


def test_surrogates_are_distinct(spark):
    people = spark.range(3000).selectExpr("'national_id' kind", "lpad(id * 3, 5, '0') identity")
    rows = private.surrogates(people, "key").collect()
    assert len(rows) == 3000 == len({r.surrogate for r in rows})
    assert not {r.surrogate for r in rows} & {r.identity for r in rows}


def test_long_passwords_in_addresses(spark):
    login = "https://user:" + "Aa-b" * 40 + "@host.example/"  # made up for the test
    found = secrets.secret_spans(docs(spark, [f"see {login} or https://host.example:80/a@b"])).first().spans
    assert [(s.kind, s.start, s.end) for s in found] == [("url_login", 9, 4 + len(login) - len("host.example/"))]


def test_surrogates_of_short_addresses_run_out_and_grow(spark):
    short = [f"{a}@{b}.com" for a in "aeiou" for b in "aeiou"]
    rows = private.surrogates(spark.createDataFrame([("email", s) for s in short], "kind string, identity string"), "key").collect()
    assert len({r.surrogate for r in rows}) == 25 and not {r.surrogate for r in rows} & set(short)
    text = private.replace_private(docs(spark, [" ".join(short).replace("a@", "A@")]), "key").first().text
    assert len(set(text.split())) == 25 and all(re.fullmatch(r"[A-Za-z]+@[a-z]+\.com", s) for s in text.split())


def test_people_keep_their_family_name(spark):
    found = private.replace_private(docs(spark, ["Mr. John Smith came. Mr Smith left, Mrs Ann Smith stayed, so did Mr John Brown."]), "k").first()
    full, alone, wife, other = re.findall(r"Mrs?\.? ((?:[A-Z][\w-]+ ?)+)(?= |,|\.)", found.text)
    assert full.split()[-1] == alone.strip() == wife.split()[-1] != other.split()[-1]
    assert full.split()[0] == other.split()[0] != wife.split()[0] and found.n_replaced == 4


def test_empty_tables(spark):
    none = docs(spark, ["x"]).filter("doc_id < 0")
    assert secrets.secret_spans(none).count() == secrets.redact(none).count() == private.replace_private(none, "k").count() == 0
    assert html_text.extract_text(pages(spark, [("a", "b")]).filter("page_id < 0")).count() == 0


def main_text(page):
    return html_text.main_text(html_text.parse(page), set())


def test_stray_quotes_in_tags():
    assert main_text('<p>One <a href="x"">link text</a> and more</p><p class="b">Two</p>') == "One link text and more\nTwo"
    assert main_text("<p title=don't>One</p><p title='a > b'>It's two</p>") == "One\nIt's two"


def test_a_teaser_is_not_the_main_text():
    story = "".join(f"<p>Paragraph {k} of a long story.</p>" for k in range(20))
    text = main_text(f'<div class="sidebar"><p>Elsewhere</p></div><article>Read this too</article><div class="story">{story}</div>')
    assert "Paragraph 19 of a long story." in text and "Elsewhere" not in text
    assert main_text(f"<article>{story}</article><div>Latest news</div>").startswith("Paragraph 0") and "Latest" not in main_text(f"<article>{story}</article><div>Latest news</div>")


def test_reader_comments_go_whatever_holds_them():
    said = "<p>I think otherwise.</p>" * 40  # longer than the story
    story = "<p>The story is here.</p>"
    for comments in (f'<article class="comment-body">{said}</article>', f'<section id="comments">{said}</section>', f'<ol class="commentlist"><li id="comment-12">{said}</li></ol>'):
        assert main_text(f"<article>{story}{comments}</article>") == main_text(f"<div>{story}</div>{comments}") == "The story is here."
    assert main_text('<body class="comments-open"><div class="post has-comments"><h2 id="comments">Comments on law</h2><p>Text</p></div>') == "Comments on law\nText"


def test_an_articles_own_header_goes():
    assert main_text("<article><header><p>By A. Writer</p></header><h1>Headline</h1><p>Text</p></article>") == "Headline\nText"


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        start = time.perf_counter()
        assert main_text("<div>" * depth + "deep" + "</div>" * depth) == "deep"
        return time.perf_counter() - start

    assert min(seconds(40000) for _ in range(3)) < 40 * min(seconds(4000) for _ in range(3))


def test_pages_without_an_id_lose_their_templates_too(spark):
    rows = [(None, "http://n.example/", f"<div><div>Menu of the site</div></div><p>{'Own words. ' * k}</p>") for k in range(3, 12)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert not [r for r in html_text.extract_text(frame).collect() if "Menu" in r.text]
