"""Writers: landed CSV text, versioned catalogue tables, views and JDBC."""
