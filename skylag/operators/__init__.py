"""Generic DataFrame operators. They are independent of the flight schema and take column names as arguments."""
