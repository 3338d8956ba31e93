"""feedlens: product analytics, daily segment ETL, KPI reporting and crawl
frontier jobs for a social app's event logs, written as Spark DataFrame plans.

Packages:

* `feedlens.operators` - DataFrame -> DataFrame jobs (audience, lifecycle,
  segments, report, crawl, boxscores);
* `feedlens.functions` - shared column expressions and the HTML anchor scanner;
* `feedlens.sources` - table and file scans, JDBC extract, the summary table;
* `feedlens.plans` - jobs that write (loads, backfill, outbox, crawl steps);
* `feedlens.streaming` - the streaming counters and the streamed summary;
* `feedlens.runs` - every job as a function of (spark, data folder).

No job collects data to the driver; the only Python on executors is the
HTML anchor scanner.
"""
