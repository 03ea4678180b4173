-- The archived documents that are complete JSON objects. Member types are tested apart from this.
SELECT * FROM serving_history WHERE CASE WHEN json_valid(cate_info) THEN json_type(cate_info) END = 'OBJECT'
