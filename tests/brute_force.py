"""Pure Python reference implementations of queries SQL can't express, named after each query."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, permutations
from zoneinfo import ZoneInfo

from gigledger.schemas import RAW_FIELDS
from tests.html_tree import extract_event_paths, parse_listing
from tests.support import load

NO_LISTING = dict.fromkeys(RAW_FIELDS)


def agenda_links(folder: str) -> Iterator[tuple]:
    for link in _load_links(folder):
        yield link["agenda_id"], link["link_no"], link["agenda_year"], link["url"]


def page_fields(folder: str) -> Iterator[tuple]:
    for page in load(folder, "event_pages"):
        listing = parse_listing(page["html"])
        yield page["page_id"], listing is not None, *(listing or NO_LISTING).values()


def scrape_to_csv(folder: str) -> Iterator[tuple]:
    for link in _load_links(folder):
        for page in _get_valid_fetches(folder, link["url"])[-1:]:
            yield link["agenda_year"], *page["listing"].values()


def year_rescrape(folder: str) -> Iterator[tuple]:
    agenda_years = {page["agenda_year"] for page in load(folder, "agenda_pages")}
    rescraped_years = agenda_years & {2005, max(agenda_years)}
    for year, *fields in scrape_to_csv(folder):
        if year in rescraped_years:
            yield year, True, *fields
    for listing in load(folder, "raw_listings"):
        if listing["file_year"] not in rescraped_years:
            yield listing["file_year"], False, *(
                listing[field] or None for field in RAW_FIELDS
            )


def crawl_frontier(folder: str) -> Iterator[tuple]:
    years_by_url = defaultdict(list)
    for link in _load_links(folder):
        years_by_url[link["url"]].append(link["agenda_year"])
    for url, years in years_by_url.items():
        if not _get_valid_fetches(folder, url):
            fetch_times = [
                page["fetched_at"] for page in _load_fetches_by_url(folder).get(url, [])
            ]
            reason = "failed" if fetch_times else "unfetched"
            yield url, min(years), len(years), len(fetch_times), max(
                fetch_times, default=None
            ), reason


def crawl_coverage(folder: str) -> Iterator[tuple]:
    for year in {link["agenda_year"] for link in _load_links(folder)}:
        urls = {
            link["url"] for link in _load_links(folder) if link["agenda_year"] == year
        }
        usable = sum(bool(_get_valid_fetches(folder, url)) for url in urls)
        unfetched = len(urls - set(_load_fetches_by_url(folder)))
        yield year, len(urls), usable, len(
            urls
        ) - usable - unfetched, unfetched, usable / len(urls)


def selector_health(folder: str) -> Iterator[tuple]:
    listings_by_month = defaultdict(list)
    for url in _load_fetches_by_url(folder):
        for page in _get_valid_fetches(folder, url):
            listings_by_month[page["fetched_at"].date().replace(day=1)].append(
                page["listing"]
            )
    all_listings = [
        listing for listings in listings_by_month.values() for listing in listings
    ]
    for month, listings in listings_by_month.items():
        for field in RAW_FIELDS:
            filled = sum(listing[field] is not None for listing in listings)
            fill_rate = filled / len(listings)
            baseline = sum(
                listing[field] is not None for listing in all_listings
            ) / len(all_listings)
            yield month, field, len(
                listings
            ), filled, fill_rate, baseline, fill_rate < baseline / 2


def page_changes(folder: str) -> Iterator[tuple]:
    for url in _load_fetches_by_url(folder):
        for previous_page, page in pairwise(_get_valid_fetches(folder, url)):
            for field in RAW_FIELDS:
                old = previous_page["listing"][field]
                new = page["listing"][field]
                if old != new:
                    yield page["page_id"], field, url, page["fetched_at"], old, new


def stream_link_fetch_join(folder: str) -> Iterator[tuple]:
    for link in _load_links(folder):
        matched_fetch = None, None, None
        for page in reversed(_get_valid_fetches(folder, link["url"])):
            wait_seconds = (page["fetched_at"] - link["fetched_at"]).total_seconds()
            if 0 <= wait_seconds <= 3600:
                matched_fetch = (
                    page["page_id"],
                    int(wait_seconds),
                    page["listing"]["name"],
                )
        yield link["agenda_id"], link["link_no"], link["url"], *matched_fetch


def elapsed_duration(folder: str) -> Iterator[tuple]:
    for event in load(folder, "published_events"):
        start = _parse_local_time(event, "start")
        end = _parse_local_time(event, "end")
        if start and end:
            elapsed = (end.timestamp() - start.timestamp()) / 60
            yield event["event_id"], elapsed, elapsed - (
                end - start
            ).total_seconds() / 60
        else:
            yield event["event_id"], None, None


def artist_components(folder: str) -> Iterator[tuple]:
    components: list[set[str]] = []
    for lineup in filter(None, load_lineups(folder)):
        overlapping = [c for c in components if c & lineup]
        components = [c for c in components if not c & lineup] + [
            lineup.union(*overlapping)
        ]
    for component in components:
        component_id = min(component)
        yield from ((artist, component_id, len(component)) for artist in component)


def artist_rank(folder: str) -> Iterator[tuple]:
    weights = defaultdict(Counter)
    for lineup in load_lineups(folder):
        for artist, neighbor in permutations(lineup, 2):
            weights[artist][neighbor] += 1
    scores = {artist: 1 / len(weights) for artist in weights}
    for _ in range(20):
        contributions = Counter()
        for artist, neighbors in weights.items():
            score_per_weight = scores[artist] / neighbors.total()
            for neighbor, weight in neighbors.items():
                contributions[neighbor] += score_per_weight * weight
        scores = {
            artist: 0.15 / len(weights) + 0.85 * contributions[artist]
            for artist in weights
        }
    return ((artist, len(weights[artist]), score) for artist, score in scores.items())


def load_lineups(folder: str) -> list[set[str]]:
    return [
        distinct_non_null(event["lineup"]) for event in load(folder, "published_events")
    ]


def distinct_non_null(values: list[str | None] | None) -> set[str]:
    return set(values or ()) - {None}


@cache
def _load_links(folder: str) -> list[dict]:
    return [
        {**agenda, "link_no": link_no, "url": "https://guide.example" + path}
        for agenda in load(folder, "agenda_pages")
        for link_no, path in enumerate(extract_event_paths(agenda["html"]), 1)
    ]


@cache
def _load_fetches_by_url(folder: str) -> dict[str, list[dict]]:
    fetches_by_url: dict[str, list[dict]] = {}
    pages = load(folder, "event_pages")
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        fetches_by_url.setdefault(page["url"], []).append(
            {**page, "listing": parse_listing(page["html"])}
        )
    return fetches_by_url


def _get_valid_fetches(folder: str, url: str) -> list[dict]:
    return [
        page for page in _load_fetches_by_url(folder).get(url, []) if page["listing"]
    ]


def _parse_local_time(event: dict, side: str) -> dt.datetime | None:
    date = event[f"{side}_date"]
    time_str = event[f"{side}_time"]
    if date and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", time_str or ""):
        return dt.datetime.combine(
            date, dt.time.fromisoformat(time_str), ZoneInfo("Europe/Brussels")
        )
    return None
