-- Raw contents occurring on two or more lines of one file.
SELECT source_file, building, device, "timestamp", pointName, value,
       count(*) AS copies, min(line_no) AS first_line
FROM readings
GROUP BY source_file, building, device, "timestamp", pointName, value, note
HAVING count(*) >= 2
