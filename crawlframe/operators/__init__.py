"""DataFrame -> DataFrame operators of the crawl pipeline."""
