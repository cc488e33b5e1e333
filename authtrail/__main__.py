from authtrail.cli import main

main()
