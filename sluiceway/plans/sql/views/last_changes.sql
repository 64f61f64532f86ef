-- Each id's last change.
SELECT *
FROM numbered_changes
WHERE NOT is_repeat
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
