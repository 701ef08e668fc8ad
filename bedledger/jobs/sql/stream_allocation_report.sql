-- After the last batch the stream has published the batch report.
SELECT * FROM ${allocation_report}
