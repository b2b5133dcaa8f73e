-- The link of each downloaded filing.
SELECT DISTINCT ticker, accession_number,
       'https://www.sec.gov/cgi-bin/browse-edgar?action=getcompany&CIK=' || ticker
           || '&type=10-K&dateb=&owner=include&count=40' AS url
FROM located_files
