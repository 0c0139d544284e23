"""Pipelines for the auxiliary feeds: fuel prices, production reports and vehicle registrations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.operators import fuel, grids, market, pages, production, registrations
from forecourt.operators.joins import join_lookup
from forecourt.plans.ledger import Intake
from forecourt.session import run_concurrently
from forecourt.sources.csv_files import read_archive_file
from forecourt.sources.scratch import staged
from forecourt.sources.tables import read_pages, read_table
from forecourt.sources.warehouse import Warehouse, read_listings


def fuel_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and export each page's petrol and diesel prices, and quarantine invalid pages."""
    warehouse = Warehouse(spark, output_dir)
    parsed_pages = staged(fuel.price_pages(read_pages(spark, data_dir, "fuel_pages")))
    quotes = fuel.fuel_quotes(parsed_pages)
    run_concurrently(
        spark,
        partial(warehouse.export, "fuel_quotes", quotes),
        partial(warehouse.quarantine, "fuel_pages", fuel.rejected_pages(parsed_pages)),
    )
    return quotes


def fuel_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fuel price history from the archive pages.

    The ``fuel_price_history`` export can be passed to ``ingest_fuel_prices`` as ``archive_file``.
    """
    history = staged(fuel.fuel_price_history(read_pages(spark, data_dir, "fuel_pages")))
    Warehouse(spark, output_dir).export(
        "fuel_price_history", fuel.history_as_archive(history)
    )
    return history


def ingest_fuel_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_file: str | None = None,
) -> DataFrame:
    """Add the fetched price pages to the archive, and store one row of fuel prices per date."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.fuel_prices.create()
    if archive_file:
        archive = read_archive_file(spark, archive_file)
    else:
        archive = read_table(spark, data_dir, "fuel_archive", optional=True)
    load_fuel_prices(warehouse, read_table(spark, data_dir, "fuel_pages"), archive)
    return warehouse.fuel_prices.read()


def weekly_market_with_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fuel type's weekly supply, mean price and time to sell with the fuel prices."""
    prices = fuel.prices_by_date(
        read_table(spark, data_dir, "fuel_archive", optional=True)
    )
    return market.join_weekly_market_with_fuel(read_listings(spark, data_dir), prices)


def report_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union each PDF report's tables under one header, drop empty rows and columns, and export."""
    cells = staged(grids.report_grid(read_table(spark, data_dir, "report_grids")))
    Warehouse(spark, output_dir).export("report_grid", cells)
    return cells


def union_year_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = grids.FIRST_YEAR,
    footer_rows: int = 0,
) -> DataFrame:
    """Union and export the workbooks' year sheets, and quarantine workbooks that have none."""
    warehouse = Warehouse(spark, output_dir)
    grid_rows = read_table(spark, data_dir, "report_grids")
    cells = staged(grids.union_year_sheets(grid_rows, first_year, footer_rows))
    rejected_workbooks = grids.workbooks_without_year_sheets(grid_rows, first_year)
    run_concurrently(
        spark,
        partial(warehouse.export, "year_sheets", cells),
        partial(warehouse.quarantine, "workbooks", rejected_workbooks),
    )
    return cells


def workbook_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the workbooks' year sheets into one row per model, figure type and month."""
    figures = production.workbook_figures(read_table(spark, data_dir, "report_grids"))
    return figures.select(schemas.PRODUCTION_SCHEMA.names)


def ingest_production_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the PDF reports' month columns, and load the rows into the production table."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.production.create()
    load_production_reports(warehouse, read_table(spark, data_dir, "report_grids"))
    return warehouse.production.read()


def merge_production_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest figure per model, type and month, as later documents revise earlier ones.

    Each document's own figures are also stored, so documents may arrive out of order, in parts or
    more than once. Only figures affected by a new document or late-arriving rows are recomputed.
    """
    warehouse = Warehouse(spark, output_dir)
    key_cols = list(production.FIGURE_KEY)
    reports = read_table(spark, data_dir, "report_grids")
    intake = Intake.of_rows(warehouse, "production_statements", reports, "doc_id")
    updates = production.statements(intake.pending_rows(reports))
    statements = warehouse.table("production_statements", updates.schema).create()
    stale_rows = intake.pending_rows(statements.read())
    statements.upsert(updates, [*key_cols, "doc_id"], instead_of=stale_rows)
    intake.finish()

    # Each merge is labelled with the latest statements version it includes, as a high-water mark.
    figures = warehouse.table(
        "production_figures", schemas.CURRENT_FIGURE_SCHEMA
    ).create()
    last_merged = int(figures.current()[-1].label or 0)
    pending_versions = [
        version for version in statements.current() if version.number > last_merged
    ]
    label = str(pending_versions[-1].number)
    if pending_versions[0].replaces:
        figures.replace(production.current_figures(statements.read()), label)
    else:
        changed_keys = statements.read(pending_versions).select(key_cols).distinct()
        revised = production.current_figures(
            join_lookup(statements.read(), changed_keys, key_cols, "left_semi")
        )
        figures.upsert(revised, key_cols, label)
    return figures.read()


def production_vs_resale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model year's new-car sales with its used-market supply and time to sell."""
    statements = production.statements(read_table(spark, data_dir, "report_grids"))
    figures = production.current_figures(statements)
    return production.production_vs_resale(figures, read_listings(spark, data_dir))


def ingest_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid CSV files linked from the portal pages to the registrations table."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.registrations.create()
    load_registrations(
        warehouse,
        read_pages(spark, data_dir, "portal_pages"),
        read_table(spark, data_dir, "registration_files"),
    )
    return warehouse.registrations.read()


def registration_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded registration file, and count the totals that do not reconcile."""
    files = read_table(spark, data_dir, "registration_files")
    return registrations.audit(registrations.read_records(files))


def listings_per_registered_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's listing count with the number of cars registered in its district."""
    links = pages.csv_links(read_pages(spark, data_dir, "portal_pages"))
    files = registrations.linked_files(
        links, read_table(spark, data_dir, "registration_files")
    )
    districts = registrations.accepted_records(
        staged(registrations.read_records(files))
    )
    return registrations.listings_per_registered_car(
        read_listings(spark, data_dir), districts
    )


def load_fuel_prices(
    warehouse: Warehouse, fuel_pages: DataFrame, archive: DataFrame, label: str = ""
) -> DataFrame:
    """Export the extended archive, insert prices for new dates, and return the inserted rows."""
    parsed_pages = _parse_price_pages_incrementally(warehouse, fuel_pages)
    extended_archive = fuel.extend_archive(archive, parsed_pages)
    prices = fuel.prices_by_date(extended_archive)
    inserted, *_ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.fuel_prices.insert_if_absent, prices, ["effective_date"], label
        ),
        partial(warehouse.export, "fuel_archive", extended_archive),
        partial(warehouse.quarantine, "fuel_pages", fuel.rejected_pages(parsed_pages)),
    )
    return inserted


def load_production_reports(
    warehouse: Warehouse, report_grids: DataFrame, label: str = ""
) -> DataFrame:
    """Upsert and export the figures of new or updated reports, and return the upserted rows.

    Late-arriving rows may contain a report's header, so an updated report is reprocessed in full.
    """
    intake = Intake.of_rows(warehouse, "report_grids", report_grids, "doc_id")
    figures = production.report_figures(intake.pending_rows(report_grids))
    stale_rows = intake.pending_rows(warehouse.production.read())
    upserted = warehouse.production.upsert(
        figures, production.CELL_KEY, label, instead_of=stale_rows
    )
    warehouse.mirror(warehouse.production, "production")
    intake.finish()
    return upserted


def load_registrations(
    warehouse: Warehouse, portal_pages: DataFrame, files: DataFrame, label: str = ""
) -> DataFrame:
    """Append, export and return the records of linked files that have not been loaded yet."""
    loaded_ids = warehouse.registrations.read().select("file_id").distinct()
    loaded_urls = files.join(loaded_ids, "file_id", "left_semi").select("url")
    links = staged(pages.csv_links(portal_pages))
    new_files = registrations.linked_files(
        join_lookup(links, loaded_urls, ["url"], "left_anti"), files
    )
    records = staged(registrations.read_records(new_files))
    appended, *_ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.registrations.append,
            registrations.accepted_records(records),
            label,
        ),
        partial(
            warehouse.quarantine,
            "registration_files",
            registrations.rejected_files(records),
        ),
        partial(
            warehouse.quarantine,
            "portal_pages",
            registrations.broken_links(links, files),
        ),
    )
    warehouse.mirror(warehouse.registrations, "registrations")
    return appended


def _parse_price_pages_incrementally(
    warehouse: Warehouse, fuel_pages: DataFrame
) -> DataFrame:
    """Return ``fuel.price_pages``, cached across runs. Ids below the first new one are skipped."""
    table = warehouse.table(
        "parsed_fuel_pages", fuel.price_pages(fuel_pages).schema
    ).create()
    unparsed = fuel.current_pages(fuel_pages).join(table.read(), "page_id", "left_anti")
    min_page_id = unparsed.select(F.min("page_id")).first()[0]
    if min_page_id is not None:
        num_partitions = warehouse.spark.sparkContext.defaultParallelism
        table.append(
            fuel.price_pages(
                unparsed.filter(col("page_id") >= min_page_id).repartition(
                    num_partitions
                )
            )
        )
    return table.read().join(fuel_pages, "page_id", "left_semi")
