"""Jobs that rank pages, publish reports, handle run requests and maintain the data lake."""
