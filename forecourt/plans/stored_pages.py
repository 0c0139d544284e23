"""Jobs that parse the stored marketplace, portal and catalogue pages."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import crawl_chains, pages
from forecourt.sources.scratch import staged
from forecourt.sources.tables import read_pages
from forecourt.sources.warehouse import Warehouse


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row of raw text per listing card on the result pages."""
    return pages.listing_cards(read_pages(spark, data_dir, "result_pages"))


def page_links(
    spark: SparkSession, data_dir: str, body_type: str = "sedan"
) -> DataFrame:
    """Extract the body-type, next-page and CSV download links that the loads follow."""
    result_pages = read_pages(spark, data_dir, "result_pages")
    portal_pages = read_pages(spark, data_dir, "portal_pages")
    return pages.page_links(result_pages, portal_pages, body_type)


def crawl_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each crawl's links to find which pages it reached and where it stopped."""
    return crawl_chains.crawl_page_chains(read_pages(spark, data_dir, "result_pages"))


def new_car_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and export the new-car catalogue, following each model link to its detail page."""
    catalogue = staged(pages.new_car_specs(read_pages(spark, data_dir, "model_pages")))
    Warehouse(spark, output_dir).export("new_car_specs", catalogue)
    return catalogue
