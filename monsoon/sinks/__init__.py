"""Writers of reports: key-tab-JSON text, CSV report folders and headerless delimited rows."""
