"""Naive reference implementations of the page, file and snapshot jobs, used to verify the Spark jobs.

They share no code with the library: pages are parsed into an element tree with the standard
library's HTML parser, files are read with its CSV reader, and snapshots are compared day by day.
"""

import csv
import io
import math
import re
from datetime import datetime, timedelta
from fractions import Fraction
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, TreeBuilder

FUELS = ("PREMIER EURO 5", "HI-CETANE DIESEL EURO 5")
REGISTRATION_HEADER = (
    "Division/ District",
    "Total",
    "Motor Cars, Jeeps and Station Wagons",
    "Motor Cycles and Scoo- ters",
    "Trucks",
    "Pick- ups/ Deli- very Vans",
    "Mini Buses/ Buses/ Flying/ Luxury Coaches",
    "Taxis",
    "Auto Rick- shaws",
    "Tractors",
    "Other Vehicles",
)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__()
        self.builder = TreeBuilder()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, {name: value or "" for name, value in attrs})
        if tag in ("br", "img", "meta"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def parse_html(page: dict) -> Element:
    parser = _Tree()
    parser.feed(f"<page>{page['html'] or ''}</page>")
    return parser.builder.close()


def select(root: Element | None, selector: str) -> list[Element]:
    """Return the descendants matching a selector of ``tag.class.class`` parts, in document order."""
    if root is None:
        return []
    matches = [root]
    for part in selector.split():
        tag, *classes = part.split(".")
        descendants = {
            child for parent in matches for child in parent.iterfind(f".//{tag or '*'}")
        }
        matches = [
            element
            for element in root.iter()
            if element in descendants
            and set(classes) <= set(element.get("class", "").split())
        ]
    return matches


def one(root: Element | None, selector: str) -> Element | None:
    return next(iter(select(root, selector)), None)


def text(element: Element | None, separator: str = "") -> str:
    parts = [] if element is None else [part.strip() for part in element.itertext()]
    return separator.join(part for part in parts if part)


def cards(pages: list[dict]) -> list[dict]:
    rows = []
    for page in sorted(pages, key=lambda page: page["page_id"]):
        items = select(parse_html(page), "ul.search-results li")
        for card_no, card in enumerate(
            (li for li in items if "data-listing-id" in li.attrib), 1
        ):
            title = one(card, "a.car-name.ad-detail-path")
            price = one(card, "div.search-title-row .price-details")
            classes = [] if price is None else price.get("class").split()
            specs = [
                text(li) for li in select(one(card, "ul.search-vehicle-info-2"), "li")
            ]
            spec_names = ("model_year", "mileage", "fuel", "engine", "transmission")
            title_text = (
                None
                if title is None
                else text(title, " ").replace("for Sale", "").strip()
            )
            rows.append(
                {
                    "page_id": page["page_id"],
                    "card_no": card_no,
                    "as_of": page["as_of"],
                    "body_type": page["body_type"],
                    "listing_id": card.get("data-listing-id").strip(),
                    "title": title_text,
                    "price": text(price, " "),
                    "color": " ".join(
                        c for c in classes if c != "price-details"
                    ).replace("-", " "),
                    **dict(zip(spec_names, specs + [""] * 5)),
                    "city": text(one(one(card, "ul.search-vehicle-info.fs13"), "li")),
                    "last_updated": text(
                        one(card, "div.search-bottom.clearfix .pull-left.dated")
                    ),
                }
            )
    return rows


def extract_valid_cards(pages: list[dict]) -> list[dict]:
    return [
        card | {"listing_id": int(card["listing_id"]), "row_no": row_no}
        for row_no, card in enumerate(cards(pages))
        if re.fullmatch("[0-9]{1,18}", card["listing_id"])
    ]


def resolve_links(page: dict, anchors: list[Element]) -> list[tuple[Element, str]]:
    return [
        (a, urljoin(page["url"], a.get("href"))) for a in anchors if "href" in a.attrib
    ]


def extract_body_type_links(page: dict) -> list[tuple[str, str]]:
    anchors = select(
        parse_html(page).find(".//*[@id='browesBTSlider']"), "ul.browse-listing li a"
    )
    return [(a.get("title", ""), url) for a, url in resolve_links(page, anchors)]


def find_next_link(page: dict) -> str | None:
    return next(
        (
            url
            for _, url in resolve_links(
                page, parse_html(page).findall(".//a[@rel='next']")
            )
        ),
        None,
    )


def csv_link(page: dict) -> str | None:
    links = resolve_links(page, select(parse_html(page), "div.resource-actions a"))
    return next((url for a, url in links if a.get("href").endswith(".csv")), None)


def page_links(pages: list[dict], portal_pages: list[dict]) -> list[tuple]:
    rows = [("next", page["page_id"], 1, None, find_next_link(page)) for page in pages]
    rows += [("csv", page["page_id"], 1, None, csv_link(page)) for page in portal_pages]
    for page in pages:
        sedans = [
            link
            for link in extract_body_type_links(page)
            if link[0].lower().startswith("sedan")
        ]
        rows += [
            ("body_type", page["page_id"], pos, *link)
            for pos, link in enumerate(sedans, 1)
        ]
    return [row for row in rows if row[-1] is not None]


def trace_page_chains(pages: list[dict]) -> list[tuple]:
    page_index = {
        (p["as_of"], p["url"]): p
        for p in sorted(pages, key=lambda page: page["page_id"])
    }
    start_keys = {
        (p["as_of"], url)
        for p in page_index.values()
        for _, url in extract_body_type_links(p)
    }
    rows = []
    for as_of, start_url in start_keys & page_index.keys():
        page = page_index[as_of, start_url]
        more_links = resolve_links(page, select(parse_html(page), "a.more-link"))
        url, visited = more_links[0][1] if more_links else start_url, []
        while (as_of, url) in page_index and url not in visited:
            visited.append(url)
            url = find_next_link(page_index[as_of, url])
        stop_reason = (
            "last_page" if url is None else "loop" if url in visited else "missing_page"
        )
        for step, url in enumerate(visited, 1):
            step_reason = stop_reason if step == len(visited) else None
            rows.append(
                (
                    as_of,
                    start_url,
                    step,
                    page_index[as_of, url]["page_id"],
                    url,
                    step_reason,
                )
            )
    return rows


def new_car_specs(pages: list[dict]) -> list[tuple]:
    latest_by_url = {
        page["url"]: page for page in sorted(pages, key=lambda page: page["page_id"])
    }
    rows = []
    for page in pages:
        anchors = select(
            parse_html(page), "ul.list-unstyled.model-list.row.item.clearfix li a"
        )
        for position, (anchor, url) in enumerate(resolve_links(page, anchors), 1):
            detail = parse_html(latest_by_url.get(url, {"html": None}))
            specs = dict.fromkeys(["km", "transmission", "fuel type", "engine"], "")
            for item in select(detail, "ul.engine-specs li"):
                item_text, strong = text(item, " ").lower(), one(item, "strong")
                keyword = next(
                    (keyword for keyword in specs if keyword in item_text), None
                )
                if keyword == "km":
                    specs[keyword] = item_text
                elif keyword and strong is not None:
                    specs[keyword] = text(strong, " ")
            price = text(one(detail, "label.generic-green.nomargin.mt20.show"), " ")
            used_link = one(detail, "a.btn.btn-link-outline.fs12.mt10")
            model_fields = (
                page["page_id"],
                position,
                page["body_type"],
                text(anchor, " "),
            )
            rows.append(
                (
                    *model_fields,
                    price,
                    "" if used_link is None else used_link.get("title"),
                    *specs.values(),
                )
            )
    return rows


def parse_pump_price(cell: str) -> float | None:
    cell = cell.replace("Rs.", "").replace("/Ltr", "").strip()
    return float(cell) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", cell) else None


def parse_label_date(label: str | None):
    try:
        date_text = (
            (label or "").strip().lower().removeprefix("effective from:").strip()
        )
        return datetime.strptime(date_text, "%B %d, %Y").date()
    except ValueError:
        return None


def extract_price_quotes(page: dict) -> list[tuple[str, float]]:
    table_rows = select(
        one(parse_html(page), "section.accordSec table.uk-table tbody"), "tr"
    )
    table = [[text(td) for td in select(tr, "td")] for tr in table_rows]
    quotes = [
        (row[0], parse_pump_price(row[1]))
        for row in table
        if len(row) > 1 and row[0] in FUELS
    ]
    is_valid = page["page_kind"] == "current" and all(
        price is not None for _, price in quotes
    )
    return quotes if is_valid else []


def fuel_prices(archive: list[dict], pages: list[dict]) -> list[tuple]:
    prices_by_date = {}
    for row in sorted(archive, key=lambda row: row["row_no"]):
        prices = [finite(row["premier_euro_5"]), finite(row["hi_cetane_diesel_euro_5"])]
        prices_by_date.setdefault(parse_label_date(row["effective_date"]), prices)
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        if quotes := dict(extract_price_quotes(page)):
            prices_by_date.setdefault(
                page["fetched_at"].date(), [quotes.get(fuel) for fuel in FUELS]
            )
    return [(day, *prices) for day, prices in prices_by_date.items() if day]


def build_fuel_history(pages: list[dict]) -> list[tuple]:
    def normalize_text(element):
        return (
            None if element is None else " ".join("".join(element.itertext()).split())
        )

    rows = []
    for page in (page for page in pages if page["page_kind"] == "archive"):
        accordions = select(parse_html(page), "section.accordSec ul.uk-accordion")
        for position, item in enumerate(
            (li for ul in accordions for li in ul.findall("li")), 1
        ):
            price_by_label = {}
            for tr in select(
                one(item, "div.uk-accordion-content table.uk-table tbody"), "tr"
            ):
                cells = [normalize_text(td) for td in select(tr, "td")]
                for label, price in zip(cells, [*cells[1:], ""]):
                    price_by_label.setdefault(label, parse_pump_price(price))
            heading = normalize_text(one(item, "a.uk-accordion-title"))
            prices = map(price_by_label.get, FUELS)
            rows.append(
                (page["page_id"], position, heading, parse_label_date(heading), *prices)
            )
    return rows


def parse_registration_file(csv_text: str | None) -> tuple[str, list[tuple]]:
    """Return the file's validation status and, if the status is "ok", its records."""
    if csv_text is None:
        return "no_text", []
    lines = [
        row
        for row in csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), ""))
        if row
    ]
    if not lines or sorted(lines[0]) != sorted(REGISTRATION_HEADER):
        return "bad_header", []
    if any(len(line) != 11 for line in lines):
        return "bad_shape", []
    rows = []
    for line in lines[1:]:
        district, *counts = [line[lines[0].index(name)] for name in REGISTRATION_HEADER]
        counts = [count.replace(",", "").strip() for count in counts]
        if not all(re.fullmatch(r"([0-9]{1,18}(\.0)?)?", count) for count in counts):
            return "bad_count", []
        rows.append(
            (
                district or None,
                *(int(c.removesuffix(".0")) if c else None for c in counts),
            )
        )
    return "ok", rows


def registrations(portal_pages: list[dict], files: list[dict]) -> list[tuple]:
    """Return the records from the first fetch of each linked CSV file, oldest file first."""
    pending_urls = set(map(csv_link, portal_pages))
    rows = []
    for file in sorted(files, key=lambda file: (file["fetched_at"], file["file_id"])):
        if file["url"] in pending_urls:
            pending_urls.remove(file["url"])
            records = parse_registration_file(file["csv_text"])[1]
            rows += [
                (file["file_id"], row_no, *record)
                for row_no, record in enumerate(records, 1)
            ]
    return rows


def finite(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def parse_amount(value: str | None, allowed_chars: str = "0123456789.") -> float | None:
    try:
        return finite(
            float("".join(char for char in value or "" if char in allowed_chars))
        )
    except ValueError:
        return None


def parse_posted_at(last_updated: str | None, seen_at: datetime) -> datetime | None:
    age = re.search(
        r"([0-9]+\.?[0-9]*)\s*(day|hr|hour|min|week)", (last_updated or "").lower()
    )
    units = {"d": "days", "h": "hours", "m": "minutes", "w": "weeks"}
    try:
        return (
            seen_at - timedelta(**{units[age[2][0]]: float(age[1])}) if age else seen_at
        )
    except OverflowError:
        return None


def cast_card(card: dict) -> dict:
    year = re.fullmatch(r"0*([0-9]{1,9})(\.0)?", (card["model_year"] or "").strip())
    return {
        "title": card["title"] or None,
        "price": parse_amount(card["price"]),
        "mileage": parse_amount(card["mileage"]),
        "fuel": card["fuel"] or None,
        "engine": parse_amount(card["engine"]),
        "transmission": card["transmission"] or None,
        "city": card["city"] or None,
        "last_updated": card["last_updated"] or None,
        "model_year": year and int(year[1]),
    }


def parse_stored_date(value: str | None) -> datetime | None:
    pattern = r"\s*(\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)?)\s*"
    match = re.fullmatch(pattern, value or "")
    try:
        return match and datetime.fromisoformat(match[1])
    except ValueError:
        return None


def comparisons(snapshots: list[dict], master_rows: list[dict]) -> list[dict]:
    """Compare each daily snapshot with the master; unsold listings become the next master."""

    def deduplicate(rows):
        ordered = sorted(rows, key=lambda row: -row["row_no"])
        return {
            row["listing_id"]: row for row in ordered if row["listing_id"] is not None
        }

    master = {
        key: cast_card(row) | {"date_posted": parse_stored_date(row["date_posted"])}
        for key, row in deduplicate(master_rows).items()
    }
    result = []
    for as_of in sorted(
        {card["as_of"] for card in snapshots if card["listing_id"] is not None}
    ):
        current = {}
        for key, card in deduplicate(
            c for c in snapshots if c["as_of"] == as_of
        ).items():
            parsed_date = parse_posted_at(card["last_updated"], as_of)
            date_posted = master[key]["date_posted"] if key in master else parsed_date
            current[key] = cast_card(card) | {"date_posted": date_posted}
        for key, values in (master | current).items():
            status = (
                "new" if key not in master else "present" if key in current else "sold"
            )
            days_to_sell = None
            if status == "sold" and values["date_posted"]:
                micros = (as_of - values["date_posted"]) // timedelta(microseconds=1)
                days_to_sell = float(round(Fraction(micros, 86_400_000_000), 2))
            keys = {"as_of": as_of, "listing_id": key}
            result.append(
                keys | values | {"status": status, "time_to_sell": days_to_sell}
            )
        master = current
    return result


def inserted(comparison_rows: list[dict], existing_rows: list[dict]) -> list[dict]:
    """Return the rows to insert into a first-write-wins table."""
    seen_ids = {row["listing_id"] for row in existing_rows}
    rows = []
    for row in comparison_rows:
        if row["date_posted"] and row["listing_id"] not in seen_ids:
            seen_ids.add(row["listing_id"])
            rows.append(row)
    return rows
