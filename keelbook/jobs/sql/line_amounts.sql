SELECT * FROM priced_lines
