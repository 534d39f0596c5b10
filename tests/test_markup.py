"""Tests for HTML extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from gigledger.operators.pages import extract_event_links, extract_page_fields
from tests.html_tree import parse_listing
from tests.support import make_df, collect_records

PAGE = """<html><script>var block = '<div id="eventinfo">';</script>
<div class="titlewithnav">Not this one</div>
<DIV data-note="a > b" ID=eventinfo><!-- <div class="titlewithnav">Nor this</div> -->
  <div class="big titlewithnav"> Fog <div><b>&amp;</b> Dub</div><script>1</script>&#33; </div>
  <meta content='2019-10-18T23:00' itemprop="startDate"/><meta itemprop="endDate" content="">
  <span itemprop="name">Not the venue</span>
  <div itemprop="location"><span itemprop="name">Caf&eacute; <span>Vo</span></span></div>
  <div class="table-partydetail">
    <div class="value-partydetail">18+</div>
    <div title="Genre indication" class="label-partydetail">Genre</div><br>
    <div><div class="value-partydetail">Not a sibling</div></div>
    <div class="value-partydetail">Dub,&nbsp;Fog &amp;amp; 1 < 2</div>
  </div>
  <div class="table-partydetail"><div class="value-partydetail">1.200 <i>people</i></div></div>
  <div itemprop="offers"><div>Presale: 9,00</div><div>Door: 12,00</div></div>
  <div class="lineup-partydetail"><h3>Acts</h3><div>Vo, <a>Zar</a></div><div>More</div></div>
  <span class="red smallfont bold">Not the state</span><span class="red smallfont">SOLD OUT</span>
</div><span itemprop="streetAddress">Outside Lane 1</span></html>"""

FIELDS = {
    "name": " Fog & Dub! ",
    "start_date": "2019-10-18T23:00",
    "location": "Café Vo",
    "capacity": "1200",
    "price": "Presale: 9,00Door: 12,00",
    "genre": "Dub,\u00a0Fog &amp; 1 < 2",
    "lineup": "Vo, Zar",
    "state": "SOLD OUT",
}


def extract_fields(spark, pages: list[str | None]) -> list[dict]:
    fetches = make_df(spark, "event_pages", [{"html": html} for html in pages])
    return collect_records(
        extract_page_fields(fetches)
        .orderBy("page_id")
        .drop("page_id", "url", "fetched_at")
    )


def given(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not None}


def test_fields_are_extracted_only_from_event_block(spark):
    assert given(extract_fields(spark, [PAGE])[0]) == {"has_info": True, **FIELDS}
    assert given(parse_listing(PAGE)) == FIELDS


def test_pages_without_an_event_block_have_no_fields(spark):
    pages = [
        None,
        "",
        '<!-- <div id="eventinfo"> -->',
        '<p id="eventinfo"><div id="eventinfo2">',
    ]
    assert [given(row) for row in extract_fields(spark, pages)] == [
        {"has_info": False}
    ] * 4


def test_deeply_nested_elements_are_parsed(spark):
    title = "<div>a" * 20_000 + "</div>" * 20_000
    page = f'<div id="eventinfo"><div class="titlewithnav">{title}</div>b</div>'
    assert extract_fields(spark, [page])[0]["name"] == "a" * 20_000


def test_malformed_pages_do_not_fail_the_job(spark):
    truncated = [PAGE[:length] for length in range(len(PAGE))]
    invalid_char_refs = f"&#{'9' * 5000};&#xD800;&#0;"
    malformed = [
        PAGE.replace("&#33;", invalid_char_refs),
        "<a b='" * 50_000,
        "<" * 100_000,
    ]
    rows = extract_fields(spark, truncated + malformed)
    assert len(rows) == len(truncated) + len(malformed)
    assert {row["has_info"] for row in rows} == {False, True}


def test_only_event_links_are_extracted(spark):
    class_attr = 'class="list-group-item agendaitem"'
    html = f"""<a {class_attr} href="/party.p?id=1&amp;x=1&region=2">one</a>
        <a {class_attr}>no target</a> <a {class_attr} href="/PARTY.p">other case</a>
        <a class="list-group-item agendaitem ad" href="/party.p?id=8">other class</a>
        <script>'<a {class_attr} href="/party.p?id=9">'</script><!-- <a {class_attr} href="/party.p"> -->
        <a title="x" href='&#47;party.p?id=2' {class_attr}>two</a><a {class_attr} href="/party.p?id=2">"""
    links = extract_event_links(
        make_df(spark, "agenda_pages", [{"html": html}, {"html": None}]), "site:"
    )
    assert [(row["link_no"], row["url"]) for row in collect_records(links)] == [
        (1, "site:/party.p?id=1&x=1&region=2"),
        (2, "site:/party.p?id=2"),
        (3, "site:/party.p?id=2"),
    ]
