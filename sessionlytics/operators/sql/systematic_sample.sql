-- Every hundredth line of each file.
SELECT path, line_no, line FROM session_lines WHERE line_no % 100 = 0
