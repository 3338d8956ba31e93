"""Jobs that write: the daily segment load and its variants, the event log
load, the KPI report outbox, the dashboard refresh and the crawl steps."""
