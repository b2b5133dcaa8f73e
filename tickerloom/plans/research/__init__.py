"""Research jobs that combine stocks, prices, news and filings."""
