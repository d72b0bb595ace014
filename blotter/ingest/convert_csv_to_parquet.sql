SELECT file_name, $columns FROM $records
