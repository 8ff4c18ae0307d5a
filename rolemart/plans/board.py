"""Configuration for the source job board."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Board:
    """A job board's source name, base URL and the selectors used to parse its listing pages."""

    source: str = "orla_jobs"
    base_url: str = "https://orla-jobs.example"
    posting_link_class: str = "vacancy-card__title-link"
    posting_path: str = "/vacancies/"
    next_page_class: str = "next_page"


DEFAULT_BOARD = Board()

# SQL predicate that is true when the fetch returned HTML without an HTTP error.
FETCH_SUCCEEDED = "((http_status < 400 AND html IS NOT NULL) IS TRUE)"
