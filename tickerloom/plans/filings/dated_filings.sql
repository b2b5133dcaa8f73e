-- The stored filings with their two dates, each null if it is no real date.
SELECT *,
       if(regexp_full_match(filed_date, '\d{8}') AND filed_date >= '0001',
          try_strptime(filed_date, '%Y%m%d')::DATE, NULL) AS filed_on,
       if(regexp_full_match(period_of_report, '\d{8}') AND period_of_report >= '0001',
          try_strptime(period_of_report, '%Y%m%d')::DATE, NULL) AS period_end
FROM stored_filings
