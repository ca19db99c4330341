SELECT ModelName, ID, Expression AS Format_String_Expression FROM catalog_format_strings
